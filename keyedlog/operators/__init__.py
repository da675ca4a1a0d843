"""DataFrame operators over keyed records, composed by the jobs in :mod:`keyedlog.plans`."""
from keyedlog.operators.changelog import latest_per_key, restore_table
from keyedlog.operators.fold import fold_by_key
from keyedlog.operators.records import drop_copies, log_partitions, per_partition, sized_broadcast
from keyedlog.operators.scan import Running, running_aggregates
from keyedlog.operators.topk import top_with_ties

__all__ = [
    "Running",
    "drop_copies",
    "fold_by_key",
    "latest_per_key",
    "log_partitions",
    "per_partition",
    "restore_table",
    "running_aggregates",
    "sized_broadcast",
    "top_with_ties",
]
