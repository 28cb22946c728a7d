"""Site documents as JSON files: stored-schema reads, damage tolerance and a round trip."""

from __future__ import annotations

import datetime as dt
import json

from docframe.plans.common import sites
from docframe.schemas import SITE_SCHEMA, schema_from_json
from docframe.sources.json_files import read_flat_site_documents, read_site_documents, write_site_documents
from tests.helpers import spark_rows


def test_round_trip_of_the_stored_table(spark, sf_small, tmp_path):
    original = sites(spark, sf_small)
    write_site_documents(original, str(tmp_path / "lines"))
    back = read_site_documents(spark, str(tmp_path / "lines"), multi_line=False)
    assert spark_rows(back) == spark_rows(original)


def test_multi_line_arrays_and_damage(spark, tmp_path):
    good = [
        {"center": "A", "facility": "f1", "last_update": "2014-03-01T00:00:00.000", "location": {"latitude": "1"}},
        {"center": 5, "facility": "f2", "occupied": "not a date", "unknown": 1},
    ]
    (tmp_path / "good.json").write_text(json.dumps(good, indent=2))
    (tmp_path / "cut.json").write_text('[{"center": "B", "facil')  # made up: a body cut off mid-object
    (tmp_path / "empty.json").write_text("[]")
    rows = read_flat_site_documents(spark, str(tmp_path)).collect()
    by_facility = {r.facility: r for r in rows}
    assert by_facility["f1"].last_update == dt.datetime(2014, 3, 1) and by_facility["f1"].latitude == "1"
    assert by_facility["f2"].center == "5" and by_facility["f2"].occupied is None
    assert len(rows) == 3 and by_facility[None].center is None


def test_schema_from_stored_text():
    assert schema_from_json(SITE_SCHEMA.json()) == SITE_SCHEMA
