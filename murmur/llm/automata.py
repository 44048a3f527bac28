"""The smallest acyclic automaton of a list of words."""

from __future__ import annotations


def add_words(words: list[str], states: dict[tuple, int], arcs: list[dict[str, int]]) -> int | None:
    """The first state of an automaton that reads exactly ``words``: sorted, distinct, none the beginning of another.

    ``arcs`` holds each state's transitions, and a word ends in the state without any. States from which the same can
    be read are one, also among the automata of several calls with the same ``states`` and ``arcs``. No words give None.
    """
    path, before = [{}], ""

    def settle(depth: int) -> int:
        """Number the states of the last word beyond ``depth`` letters, which no further word will change."""
        number = -1
        while len(path) > depth:
            if number >= 0:
                path[-1][before[len(path) - 1]] = number
            state = path.pop()
            number = states.setdefault(tuple(state.items()), len(arcs))
            if number == len(arcs):
                arcs.append(state)
        if path and number >= 0:
            path[-1][before[len(path) - 1]] = number
        return number

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), 0)
        settle(same + 1)
        path += [{} for _ in word[same:]]
        before = word
    return settle(0) if words else None
