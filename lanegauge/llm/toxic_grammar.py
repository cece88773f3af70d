"""A weighted finite-state grammar for detecting verbal attacks.

Words are mapped to a small set of symbols. Five transducers are composed in a cascade: two detect
threats and insults and rewrite them as ``ATTACK``, and three scale an attack's weight depending on
whether it is targeted, negated or reported speech. Weights are multiplied across the cascade and
summed over a clause.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

OTHER, INSULT, INTENSIFIER, INTENT, HARM, TARGET, NEGATION, CONTRAST, REPORT, QUOTE = (
    range(10)
)
ATTACK = 10
SYMBOLS = range(ATTACK + 1)

# Function words for each symbol, in English, Spanish, French and German. Contractions are split
# at the apostrophe, hence the entries "t" (from "isn't") and "ll" (from "I'll").
FUNCTION_WORDS = {
    INTENSIFIER: "absolute complete damn fucking such total utter maldito puto espèce verdammter",
    INTENT: "going gonna ll shall will vamos voy allons vais werde werden",
    HARM: (
        "beat destroy hurt kill murder punch shoot stab strangle golpear matar frapper tuer "
        "töten umbringen"
    ),
    TARGET: "you your yourself eres te usted tú toi tu vous dich du euch",
    NEGATION: "never no nobody not t nunca jamais pas kein keine nicht niemals",
    CONTRAST: "but however yet pero sino mais aber sondern",
    REPORT: "called claimed quoted said says shouted wrote dijo llamó dit traité nannte sagte",
}

# Number of words after a trigger that fall within its scope.
_SCOPE_WORDS = 4

#: Maps a state and an input symbol to the next state, an output symbol and a weight.
TransitionFn = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, with arcs indexed by state and symbol. Starts at 0."""

    arcs: tuple[tuple[tuple[int, int, float], ...], ...]

    @classmethod
    def tabulate(cls, transition: TransitionFn, start_state: Hashable) -> "Transducer":
        """Build the arc table by enumerating the states reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        while len(arcs) < len(states):
            row = []
            for symbol in SYMBOLS:
                next_state, output, weight = transition(states[len(arcs)], symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                row.append((state_ids[next_state], output, weight))
            arcs.append(tuple(row))
        return cls(tuple(arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def transition(
            state: tuple[int, int], symbol: int
        ) -> tuple[Hashable, int, float]:
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.tabulate(transition, (0, 0))

    def attacks(self, clause: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the position and weight of each ``ATTACK`` emitted for a clause."""
        state = 0
        for position, symbol in enumerate(clause):
            state, output, weight = self.arcs[state][symbol]
            if output == ATTACK:
                yield position, weight


@dataclass(frozen=True)
class GrammarWeights:
    """Base weight of a threat and the context multipliers applied to attacks."""

    threat: float = 2.0
    intensified: float = 1.5
    targeted: float = 2.5
    negated: float = 0.05
    reported: float = 0.1


def build_attack_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Compose the threat, insult, target, negation and reported-speech transducers."""
    cascade = [
        _threat_transducer(weights.threat),
        _insult_transducer(weights.intensified),
        _scope_transducer(TARGET, weights.targeted),
        _scope_transducer(NEGATION, weights.negated),
        _reported_speech_transducer(weights.reported),
    ]
    return reduce(Transducer.compose, cascade)


def _threat_transducer(weight: float) -> Transducer:
    """Match nearby intent, harm and target symbols in any order, as it varies by language."""
    required = frozenset({INTENT, HARM, TARGET})
    start_state = (frozenset(), 0)

    def transition(
        state: tuple[frozenset, int], symbol: int
    ) -> tuple[Hashable, int, float]:
        seen, skips_left = state
        if symbol not in required:
            return (seen, skips_left - 1) if skips_left else start_state, symbol, 1.0
        if seen | {symbol} == required:
            return start_state, ATTACK, weight
        return (seen | {symbol}, 1), symbol, 1.0

    return Transducer.tabulate(transition, start_state)


def _insult_transducer(factor: float) -> Transducer:
    """Rewrite insults as attacks, scaling those right after an intensifier or another insult."""

    def transition(is_intensified: bool, symbol: int) -> tuple[Hashable, int, float]:
        if symbol == INSULT:
            return True, ATTACK, factor if is_intensified else 1.0
        return symbol == INTENSIFIER, symbol, 1.0

    return Transducer.tabulate(transition, False)


def _scope_transducer(trigger: int, factor: float) -> Transducer:
    """Scale attacks within ``_SCOPE_WORDS`` after a trigger. A contrast word ends the scope."""

    def transition(words_left: int, symbol: int) -> tuple[Hashable, int, float]:
        if symbol == ATTACK:
            return words_left, symbol, factor if words_left else 1.0
        if symbol in (trigger, CONTRAST):
            return _SCOPE_WORDS if symbol == trigger else 0, symbol, 1.0
        return max(words_left - 1, 0), symbol, 1.0

    return Transducer.tabulate(transition, 0)


def _reported_speech_transducer(factor: float) -> Transducer:
    """Scale attacks that follow a reporting verb or appear inside quotation marks."""

    def transition(
        state: tuple[bool, bool], symbol: int
    ) -> tuple[Hashable, int, float]:
        is_reported, is_quoted = state
        weight = factor if symbol == ATTACK and any(state) else 1.0
        is_reported = symbol == REPORT or (is_reported and symbol != CONTRAST)
        return (is_reported, is_quoted != (symbol == QUOTE)), symbol, weight

    return Transducer.tabulate(transition, (False, False))
