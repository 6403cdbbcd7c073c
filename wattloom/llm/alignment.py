"""Wagner-Fischer alignment to find the minimum-cost edits that make conversation roles alternate.

The role initials of a valid conversation match `(s?(ua)+)?`, which allows one sequence per length.
Turns are aligned to every target length that could match the best cost so far, within the diagonal
band that this cost allows (Ukkonen, 1985). Ties go to the lexicographically smallest edit script
(`audit`).

A conversation segment is aligned between two states. A state is the role initial of the last output
turn so far, `START` before the first turn, or `END` after the last turn of a valid conversation.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Edit operations, in tie-breaking order.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# Condition of a turn's text: allows any edit, can be kept with a penalty, or must be deleted.
SOUND, TRUNCATED, UNUSABLE = "+", "~", "-"

# Roles that an edit can assign to a turn, keyed by initial.
ROLES = {"u": "user", "a": "assistant"}

START, END = "^", "$"
STATES = (START, "s", "u", "a")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; `truncated` penalizes keeping a truncated one."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)[:3]) < 1 or self.truncated < 0:
            raise ValueError(f"edits must cost something: {self}")


class Alignment(NamedTuple):
    """The total cost, the edit script (one letter per edit) and the resulting role initials."""

    cost: int
    audit: str
    target: str


@lru_cache(maxsize=1 << 16)
def align(
    roles: str, conditions: str, costs: EditCosts, before: str = START, after: str = END
) -> Alignment | None:
    """Return the optimal alignment for these role initials and conditions, or None if none exists.

    Turns are appended only when `after` is `END`. Otherwise the next segment inserts them.
    """
    n_unusable = conditions.count(UNUSABLE)
    n_truncated = conditions.count(TRUNCATED)

    def min_indel_cost(target: str) -> int:
        return n_unusable * costs.delete + _shift_cost(
            len(target) - len(roles) + n_unusable, costs
        )

    def cost_lower_bound(target: str) -> int:
        # Truncated turns that are not deleted to reach the target length are kept or replaced.
        remaining = min(
            n_truncated, max(len(target) - len(roles) + n_unusable + n_truncated, 0)
        )
        return min_indel_cost(target) + remaining * min(
            costs.truncated, costs.delete + costs.insert
        )

    def align_banded(target: str, incumbent: float) -> Alignment | None:
        return _align_to(target, roles, conditions, costs, incumbent, after == END)

    targets = _iter_target_sequences(before, after, 2 * len(roles) + 2)
    targets = sorted(
        (t for t in targets if t[:1] != "s" or "s" in roles), key=cost_lower_bound
    )
    # Seed the incumbent using the narrowest band of the target with the smallest lower bound.
    best = align_banded(targets[0], min_indel_cost(targets[0])) if targets else None
    for target in targets:
        if best and cost_lower_bound(target) > best.cost:
            break
        candidate = align_banded(target, best.cost if best else math.inf)
        best = min(filter(None, [best, candidate]), default=None)
    return best


def _iter_target_sequences(before: str, after: str, max_length: int) -> Iterator[str]:
    """Yield the valid role sequences that lead from state `before` to state `after`."""
    alternation = ("au" if before == "u" else "ua") * max_length
    targets = [alternation[:length] for length in range(max_length + 1)]
    if before == START:
        targets += ["s" + target for target in targets]
    end_states = (START, "a") if after == END else (after,)
    return (target for target in targets if (target[-1:] or before) in end_states)


def _shift_cost(diagonals: int, costs: EditCosts) -> int:
    return diagonals * costs.insert if diagonals > 0 else -diagonals * costs.delete


@lru_cache(maxsize=256)
def _align_to(
    target: str,
    roles: str,
    conditions: str,
    costs: EditCosts,
    incumbent: float,
    may_append: bool,
) -> Alignment | None:
    # Unusable turns are always deleted, so diagonals are relative to the usable turns only.
    n_turns, target_len = len(roles), len(target)
    n_usable = list(
        accumulate((condition != UNUSABLE for condition in conditions), initial=0)
    )
    budget = incumbent - (n_turns - n_usable[-1]) * costs.delete
    end_diagonal = target_len - n_usable[-1]
    band = [
        diagonal
        for diagonal in range(-n_usable[-1], target_len + 1)
        if _shift_cost(diagonal, costs) + _shift_cost(end_diagonal - diagonal, costs)
        <= budget
    ]

    # Fill the DP table backwards. Each cell holds the minimum (remaining cost, next edit).
    dp = {(n_turns, target_len): (0, "")}
    unreachable = (math.inf, "")
    for i in reversed(range(n_turns + may_append)):
        for j in range(
            min(n_usable[i] + band[-1], target_len),
            max(n_usable[i] + band[0], 0) - 1,
            -1,
        ):
            options = [(dp.get((i + 1, j), unreachable)[0] + costs.delete, DELETE)]
            is_assignable = target[j : j + 1] in ROLES
            if is_assignable:
                options.append(
                    (dp.get((i, j + 1), unreachable)[0] + costs.insert, INSERT)
                )
            if (i + 1, j + 1) in dp and conditions[i] != UNUSABLE:
                keep_cost = dp[i + 1, j + 1][0] + costs.truncated * (
                    conditions[i] == TRUNCATED
                )
                if roles[i] == target[j]:
                    options.append((keep_cost, KEEP))
                elif is_assignable:
                    options.append((keep_cost + costs.rerole, REROLE))
            dp.setdefault((i, j), min(options))

    if (cost := dp.get((0, 0), unreachable)[0]) == math.inf:
        return None
    edit_script, i, j = "", 0, 0
    while edit := dp[i, j][1]:
        edit_script = edit_script + edit
        i = i + (edit != INSERT)
        j = j + (edit != DELETE)
    return Alignment(cost, edit_script, target)
