"""Helpers for building test rows and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
