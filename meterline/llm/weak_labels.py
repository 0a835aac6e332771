"""Weak supervision: labels from detectors of unknown reliability, by expectation-maximisation.

Detectors look for the same thing in different ways; each fires or stays silent.
The model has a share of positive cases and, for each detector, how often it
fires on positive and on negative ones, each being independent of the others
within a class. Three detectors or more show by their agreement which of them
can be relied on: one that fires at random agrees with the others no more often
than by chance. Only the counts of the vote patterns are needed, so the estimate
covers any number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import prod

Votes = tuple[bool, ...]

#: Cases that each rate is taken to have been seen on before the data: detectors fire on half of the
#: positive and on few of the negative ones.
SEEN, HITS, FALSE_ALARMS = 2.0, 0.5, 0.01


def posteriors(patterns: Mapping[Votes, int], rounds: int = 300) -> dict[Votes, float]:
    """The probability that a case with these votes is positive, for each pattern and its count.

    Starts from the belief that a case is positive if most detectors fire. No patterns give none.
    """
    belief = {votes: (0.02, 0.3, 0.95)[(sum(votes) > 0) + (2 * sum(votes) > len(votes))] for votes in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        positive = sum(n * belief[v] for v, n in patterns.items())
        share = (positive + FALSE_ALARMS * SEEN) / (total + SEEN)
        rates = []
        for k in range(len(next(iter(patterns), ()))):
            fired = sum(n for v, n in patterns.items() if v[k])
            rightly = sum(n * belief[v] for v, n in patterns.items() if v[k])
            rates.append(((rightly + HITS * SEEN) / (positive + SEEN), (fired - rightly + FALSE_ALARMS * SEEN) / (total - positive + SEEN)))
        for votes in patterns:
            yes = share * prod(p if v else 1 - p for v, (p, _) in zip(votes, rates))
            no = (1 - share) * prod(q if v else 1 - q for v, (_, q) in zip(votes, rates))
            belief[votes] = yes / (yes + no)
    return belief
