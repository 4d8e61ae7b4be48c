"""A weighted finite-state grammar of abusive clauses, composed from five small transducers.

Each transducer consumes one symbol per word and emits one to the next transducer. The first two rewrite insults and
threats to ABUSE; the others detect the surrounding context. An arc's weight is a multiset of named log-odds, summed
along a path, so that the values can be fitted after the transducers are composed.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce

SYMBOLS = (
    OTHER,
    STOP,
    INSULT,
    LEARNED,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORTING,
    QUOTE,
    LINK,
    ABUSE,
) = range(12)
# A clause can only be abusive if it contains one of these symbols.
TRIGGERS = (INSULT, LEARNED, HARM)

# Words and punctuation for each class. LEARNED insults (e.g. in other languages) come from labelled documents.
WORD_CLASSES = {
    STOP: ". ! ? ; 。",
    INSULT: """
        bastard clown coward cretin disgusting dimwit dumb fool fools idiot idiotic idiots imbecile jerk loser losers
        moron moronic morons pathetic scum scumbag stupid trash vermin worthless
    """,
    HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll shall we'll will",
    TARGET: "you you're your yours yourself yourselves du dich dir tu toi vous tú usted",
    NEGATION: "aren't don't isn't never no nobody not wasn't won't kein keine nicht nie jamais pas nunca",
    REPORTING: "called calling calls claimed quoted reported said says shouted told wrote nannte sagte dit dijo",
    QUOTE: '" “ ” „ « »',
    LINK: "a an are at all be being ever is really so such that the to very was were",
}

# Initial log-odds, before fitting. "clause" applies once per matched clause and "background" once per document. Learned
# stems also occur by chance, so their clauses apply "diluted" once for each doubling of the document's length.
DEFAULT_WEIGHTS = {
    "background": -5.0,
    "clause": -2.0,
    "insult": 2.5,
    "learned_insult": 2.0,
    "diluted": -0.5,
    "further_insult": 1.0,
    "threat": 1.0,
    "aimed": 2.5,
    "negated": -5.0,
    "reported": -4.5,
}

# Maximum number of content words between abuse and its target.
TARGET_REACH = 3

# A transducer maps (state, input symbol) to (next state, output symbol, arc weight names).
# The initial state is None.
Arc = tuple[Hashable, int, tuple[str, ...]]
Transducer = Callable[[Hashable, int], Arc]


def insult(has_insulted: bool | None, symbol: int) -> Arc:
    if symbol in (INSULT, LEARNED):
        weight_name = "insult" if symbol == INSULT else "learned_insult"
        return True, ABUSE, ("further_insult" if has_insulted else weight_name,)
    return has_insulted, symbol, ()


def threat(pending: int | None, symbol: int) -> Arc:
    """Detect a harm verb preceded by intent ("will hurt") or followed by a target ("hurt you")."""
    if pending == INTENT and symbol == HARM:
        return None, ABUSE, ("threat",)
    if pending == HARM and symbol == TARGET:
        return None, ABUSE, ("threat", "aimed")
    if pending == INTENT and symbol in (LINK, NEGATION):
        return pending, symbol, ()
    return (symbol if symbol in (INTENT, HARM) else None), symbol, ()


def target(seen: tuple[int, int] | None, symbol: int) -> Arc:
    """Detect a target near abuse, in either order. The state is the last TARGET or ABUSE symbol and its distance."""
    if symbol in (TARGET, ABUSE):
        return (
            (None, symbol, ("aimed",))
            if seen and seen[0] != symbol
            else ((symbol, 0), symbol, ())
        )
    if seen and symbol == OTHER:
        return ((seen[0], seen[1] + 1) if seen[1] < TARGET_REACH else None), symbol, ()
    return seen, symbol, ()


def negation(is_open: bool | None, symbol: int) -> Arc:
    """Detect abuse that follows a negation with only function words in between."""
    if symbol == ABUSE and is_open:
        return is_open, symbol, ("negated",)
    return (
        (True if symbol == NEGATION else None if symbol == OTHER else is_open),
        symbol,
        (),
    )


def reported_speech(opened_by: int | None, symbol: int) -> Arc:
    """Detect abuse inside quotation marks or after a reporting verb."""
    if symbol == ABUSE and opened_by:
        return opened_by, symbol, ("reported",)
    if symbol == QUOTE:
        return (None if opened_by == QUOTE else QUOTE), symbol, ()
    return (opened_by or REPORTING if symbol == REPORTING else opened_by), symbol, ()


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def composed(state: Hashable, symbol: int) -> Arc:
        first_state, second_state = state or (None, None)
        first_state, intermediate_symbol, first_weights = first(first_state, symbol)
        second_state, output_symbol, second_weights = second(
            second_state, intermediate_symbol
        )
        return (
            (first_state, second_state),
            output_symbol,
            first_weights + second_weights,
        )

    return composed


class ClauseGrammar:
    """The composition of all five transducers, compiled into a transition table over its reachable states."""

    def __init__(self) -> None:
        cascade = reduce(compose, [insult, threat, target, negation, reported_speech])
        states, state_ids = [None], {None: 0}
        self._arcs = []
        for state in states:
            self._arcs.append([])
            for symbol in SYMBOLS:
                next_state, _, weights = cascade(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self._arcs[-1].append((state_ids[next_state], weights))

    def path_weights(self, clause: Iterable[int]) -> list[str]:
        """Return the weight names along a clause's path, or an empty list if it contains no abuse."""
        state, weight_names = 0, []
        for symbol in clause:
            state, weights = self._arcs[state][symbol]
            weight_names += weights
        return ["clause", *weight_names] if weight_names else []
