"""Tests for the text operators. All texts, toxic language, chats and credentials are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.support")
