"""Test data builders and plain Python reference implementations for verifying the Spark jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.exports")
