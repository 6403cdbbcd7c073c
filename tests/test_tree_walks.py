"""Tests for vectorized tree traversal using narrow integer leaf indices."""

import numpy as np
import pytest

from wattloom.models.trees import Split, leaf_numbers, leaf_values


def make_step_function_tree(start, num_leaves):
    """Build a tree that predicts ceil(x) / 2, covering `num_leaves` integers from `start`."""
    if num_leaves == 1:
        return start / 2
    num_left = num_leaves // 2
    return Split(
        0,
        start + num_left - 1,
        make_step_function_tree(start, num_left),
        make_step_function_tree(start + num_left, num_leaves - num_left),
    )


@pytest.mark.parametrize(("leaves", "width"), [(2, 1), (40, 1), (255, 1), (700, 2)])
def test_traversal_finds_correct_leaves_using_narrowest_dtype(leaves, width):
    tree = make_step_function_tree(0, leaves)
    values = np.arange(-2, leaves + 2, 0.5)
    assert leaf_numbers(tree, [values]).itemsize == width
    assert list(leaf_values(tree, [values])) == list(
        np.ceil(values).clip(0, leaves - 1) / 2
    )
