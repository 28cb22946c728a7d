"""DataFrame-to-DataFrame building blocks shared by the jobs in ``docframe.plans``."""

from docframe.operators.members import explode_members, member_stats, with_member_list
from docframe.operators.records import first_per_key, numbered, prefix_max, running_sums

__all__ = [
    "explode_members",
    "first_per_key",
    "member_stats",
    "numbered",
    "prefix_max",
    "running_sums",
    "with_member_list",
]
