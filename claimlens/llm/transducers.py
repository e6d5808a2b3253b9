"""Small weighted finite-state transducers over one-character symbols."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Rules from (state, symbol) to (next state, symbol written, weight).

    A symbol without a rule is copied at no weight and keeps the state.  State
    0 is the start.
    """

    rules: dict[tuple[int, str], tuple[int, str, float]]

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.rules.get((state, symbol), (state, symbol, 0.0))

    def then(self, second: Transducer, symbols: str) -> Transducer:
        """The transducer that feeds this one's output to ``second``, over the input ``symbols``."""
        numbers = {(0, 0): 0}
        waiting, rules = [(0, 0)], {}
        while waiting:
            a, b = state = waiting.pop()
            for symbol in symbols:
                next_a, between, first_weight = self.step(a, symbol)
                next_b, written, second_weight = second.step(b, between)
                target = (next_a, next_b)
                if target not in numbers:
                    numbers[target] = len(numbers)
                    waiting.append(target)
                rules[numbers[state], symbol] = (numbers[target], written, first_weight + second_weight)
        return Transducer(rules)

    def weight(self, symbols: str) -> float:
        """Total weight of a path that reads ``symbols`` from the start."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.step(state, symbol)
            total += weight
        return total
