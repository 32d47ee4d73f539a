"""Structured Streaming jobs that keep hourly vitals and infusion runs current.

Both jobs accept late and out-of-order rows without a watermark that would drop
them.  Every micro-batch is reduced to mergeable results, which join the current
ones in the hash buckets that the batch touches; so a new file costs work in
proportion to its rows.  A restart resumes from the stream's checkpoint without
losing or double-counting rows.
"""

from .hourly_vitals import hourly_vitals_stream, hourly_vitals_result
from .infusion_runs import infusion_runs_stream, infusion_runs_result

__all__ = ["hourly_vitals_stream", "hourly_vitals_result", "infusion_runs_stream", "infusion_runs_result"]
