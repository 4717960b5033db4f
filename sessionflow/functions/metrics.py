"""Named observations for ``DataFrame.observe``."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def observation(what: str) -> Observation:
    """A new observation whose name is unique, so concurrent jobs in one session never share one."""
    return Observation(f"{what}_{uuid.uuid4().hex[:8]}")


def observed(finished: Observation, name: str) -> int:
    """A count that an observation took.

    Where Spark finds at run time that the observed rows are none, it leaves out the step that
    counts them, and the observation holds nothing. The count is 0 then.
    """
    try:
        return int(finished.get[name] or 0)
    except Py4JJavaError:
        return 0
