"""Tests for routeflow. All person records, messages and malformed payloads are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
