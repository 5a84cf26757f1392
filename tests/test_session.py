"""Intermediate data lies where all executors can read it."""

import pytest

from tablemart.session import check_shared


def test_local_folders_are_refused_on_a_cluster():
    for folder in ("file:/tmp/warehouse", "/tmp/warehouse", "warehouse"):
        with pytest.raises(ValueError):
            check_shared("spark://host:7077", folder)
        check_shared("local[4]", folder)
    check_shared("yarn", "hdfs://host/warehouse")
