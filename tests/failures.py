"""Fault injection helpers that fail a job just before or just after it publishes a version."""

from unittest import mock

from tallywick.sources.folders import Folder


def stopping_before_publishing():
    return mock.patch.object(Folder, "write_lines", side_effect=OSError("stopped"))


def stopping_after_publishing():
    original_write_lines = Folder.write_lines

    def write_then_fail(*args):
        original_write_lines(*args)
        raise OSError("stopped")

    return mock.patch.object(Folder, "write_lines", write_then_fail)
