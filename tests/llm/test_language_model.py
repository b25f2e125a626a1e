"""How the language model lays texts side by side to learn from them."""

from types import SimpleNamespace

import numpy as np

from attendance.llm.language_model import LEARNT, START, WINDOW, LanguageModel, _windows


def _learn(sizes, last=None):
    """Words that each learning step takes from texts of so many words."""
    edges = np.concatenate([[0], np.cumsum(sizes)])
    size = edges[-1]
    model = object.__new__(LanguageModel)
    zeros = {"word": (START + 1, 16), "in": (16, 96), "past": (32, 96), "bias": 96, "class": (32, 160), "class_bias": 160, "pick": (32, 32, 64), "pick_bias": (32, 64)}
    model.weights = {k: np.zeros(s, np.float32) for k, s in zeros.items()}
    model.look_up = lambda tokens: (np.arange(size) % START, None)
    steps, slopes = [], model._slopes
    model._slopes = lambda states, rows, targets: steps.append(len(targets)) or slopes(states, rows, targets)

    class Counted:
        count = 0

        def __call__(self, slopes):
            self.count += 1

    model.learn(SimpleNamespace(which=np.arange(size), edges=edges), Counted(), last)
    return steps


def test_a_long_text_takes_no_steps_of_its_own():
    sizes = [20] * 2000 + [60_000]
    steps = _learn(sizes)
    assert sum(steps) == sum(sizes)
    assert len(steps) <= sum(sizes) // (LEARNT * WINDOW) + 1


def test_repeated_texts_end_with_the_last_step():
    assert len(_learn([50] * 3000, last=5)) == 5


def test_scored_texts_stay_whole_and_start_anew():
    sizes = np.array([1, 70, 3, 500, 2])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    numbers = np.arange(edges[-1])
    seen = {}
    for real, at, given in _windows(numbers, edges, 3):
        seen |= dict(zip(at.tolist(), given.ravel()[real].tolist()))
    assert seen == {i: START if i in edges else i - 1 for i in numbers.tolist()}
