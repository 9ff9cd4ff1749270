"""The shared folder that jobs write below."""

import pytest

from sellerpulse import session


def test_run_folders_live_below_the_shared_root(spark):
    root = session.shared_root(spark)
    a, b = session.new_run_folder(spark, "job"), session.new_run_folder(spark, "job")
    assert a.startswith(root + "/sellerpulse/job-") and a != b


class _Unset:
    """A stand-in session on which no shared folder is configured."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default

    class sparkContext:
        @staticmethod
        def getConf():
            return _Unset.conf


def test_missing_shared_root_is_an_error():
    with pytest.raises(ValueError):
        session.shared_root(_Unset)
