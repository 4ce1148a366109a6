"""How words move between classes, against the likelihood of a made-up corpus counted afresh."""

import numpy as np

from emberlake.llm.class_ngrams import AROUND, CLASSES, RARE, exchange_classes, likeliest_classes, move_gains


def weight(n):
    return (n * np.log(np.maximum(n, 1))).sum()


def counted(tokens, classes):
    """Class pairs of neighbours that both have a class."""
    kinds = classes[tokens]
    both = (kinds[:-1] < RARE) & (kinds[1:] < RARE)
    between = np.zeros((RARE, RARE))
    np.add.at(between, (kinds[:-1][both], kinds[1:][both]), 1)
    return between


def likelihood(between):
    return weight(between) - weight(between.sum(axis=0)) - weight(between.sum(axis=1))


def around(tokens, classes, word):
    """Classes before and after ``word``, and how often it follows itself."""
    before, after, twice = np.zeros(RARE), np.zeros(RARE), 0
    for a, b in zip(tokens[:-1], tokens[1:]):
        twice += a == b == word
        if b == word != a and classes[a] < RARE:
            before[classes[a]] += 1
        if a == word != b and classes[b] < RARE:
            after[classes[b]] += 1
    return before, after, twice


def made_up(seed=3, words=60, length=4000):
    rng = np.random.default_rng(seed)
    tokens = np.minimum(rng.zipf(1.3, length), words - 1)
    tokens[rng.random(length) < 0.05] = 0
    classes = rng.integers(1, CLASSES + 1, words)
    classes[0], classes[-10:] = 0, RARE
    return tokens, classes


def test_gains_are_differences_of_the_likelihood():
    tokens, classes = made_up()
    between, words = counted(tokens, classes), np.arange(1, 60)
    near = [around(tokens, classes, w) for w in words]
    before, after, twice = (np.array([n[k] for n in near]) for k in range(3))
    gains = move_gains(between, classes[words], before, after, twice)
    for word, found in zip(words, gains):
        likely = []
        for kind in range(1, CLASSES + 1):
            tried = classes.copy()
            tried[word] = kind
            likely.append(likelihood(counted(tokens, tried)))
        assert np.allclose(found - found[0], np.array(likely) - likely[0], atol=1e-6)
    cells = np.hstack([before, after, twice[:, None]])
    row, place = np.nonzero(cells)
    best = likeliest_classes(np.bincount(row, minlength=len(words)), place, cells[row, place], classes[words], between)
    assert AROUND == cells.shape[1] and (best == gains.argmax(axis=1) + 1).all()


def test_exchange_ends_where_no_word_gains_by_moving():
    tokens, _ = made_up()
    bigrams = np.zeros((60, 60))
    np.add.at(bigrams, (tokens[:-1], tokens[1:]), 1)
    classes = exchange_classes(bigrams, passes=100)
    reached = likelihood(counted(tokens, classes))
    for word in range(1, 60):
        for kind in range(1, CLASSES + 1):
            tried = classes.copy()
            tried[word] = kind
            assert likelihood(counted(tokens, tried)) <= reached + 1e-6
