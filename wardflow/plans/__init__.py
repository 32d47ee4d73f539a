"""Study plans: the three pipeline stages and the report queries built on them."""

from .study import Study, study

__all__ = ["Study", "study"]
