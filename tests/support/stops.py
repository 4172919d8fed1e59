"""Inject a failure at a chosen point in a job to simulate a node crash."""

from contextlib import contextmanager

import pytest

from trayline.sources.files import SharedPath


@contextmanager
def stop_before_commit(version):
    """Fail the wrapped job after commit ``version`` is fully written but before it is published."""
    original_publish = SharedPath.publish_text

    def publish_or_fail(path, text):
        if str(path).endswith(f"{version:010d}.json"):
            raise OSError("stopped on purpose")
        original_publish(path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
