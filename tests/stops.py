"""Fault injection that simulates a cluster failure partway through a job."""

from itertools import count
from unittest.mock import patch

from formguide.sources.tables import StoredTable

_FAILURE_MESSAGE = "stopped for the test"


def run_with_write_failure(fail_at, job, *args):
    """Run ``job``, failing stored table write number ``fail_at`` (1-based). Return False if it made fewer writes."""
    write_counter = count(1)
    original_write = StoredTable._write

    def write_or_fail(*write_args):
        if next(write_counter) == fail_at:
            raise RuntimeError(_FAILURE_MESSAGE)
        return original_write(*write_args)

    with patch.object(StoredTable, "_write", write_or_fail):
        try:
            job(*args)
        except Exception as error:
            if _FAILURE_MESSAGE not in str(error):
                raise
            return True
    return False
