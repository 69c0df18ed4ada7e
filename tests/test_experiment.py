"""Runs are independent and resumable; stored classifiers predict alike wherever they are applied."""

from __future__ import annotations

import numpy as np
import pytest
from tabselect.session import stored_result


def test_result_of_a_failed_build_is_not_used(spark):
    def fail(folder):
        raise OSError("disk full")

    with pytest.raises(OSError):
        stored_result(spark, "test", (1,), fail)
    built = []
    folders = [stored_result(spark, "test", (1,), built.append) for _ in range(2)]
    assert folders == built * 2
