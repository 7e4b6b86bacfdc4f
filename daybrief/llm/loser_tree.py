"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield the items of all sorted runs in order, reading one item ahead in each run.

    Each internal node stores the run that lost its comparison. When the winning run advances to its next item, only
    the comparisons on its path to the root are repeated: one per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not _EXHAUSTED and (
            heads[b] is _EXHAUSTED or heads[a] < heads[b]
        )

    # Node n has children 2n and 2n + 1; the leaf for run r is at index num_runs + r.
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
