"""A weighted pattern grammar for abusive clauses, composed of five finite-state transducers.

Tokens are first mapped to word classes. The insult and threat transducers may rewrite a token as a
match. The negation and reported-speech transducers down-weight matches in their scope. The target
transducer accepts paths with exactly one match and weights them by whether the match targets a
person. A clause's evidence is the sum of its path weights.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from marketlens.llm.transducers import Arc, Transducer
from marketlens.llm.words import split_into_chunks

WORD = "word"
SLUR = "slur"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
INSULT, THREAT = MATCHES = ("insult", "threat")
ALPHABET = (WORD, SLUR, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, *MATCHES)

# English cue words for each closed word class.
CUES = {
    VIOLENCE: "kill murder stab shoot strangle beat punch hurt lynch rape",
    INTENT: "will ll gonna going should want wanna deserve deserves",
    TARGET: "you your yours yourself yourselves u he him she her they them",
    NEGATION: "not no never nobody hardly isn't aren't wasn't weren't ain't don't won't wouldn't",
    REPORT: "said says wrote writes called claimed claims shouted quoted reported according",
    QUOTE: '" “ ” « »',
}
# Prior probability that a text is toxic, given one of these words and no other context.
SEED_INSULTS = {
    0.75: "asshole bastard bitch cunt dickhead motherfucker scumbag shithead wanker",
    0.5: "cretin dumbass halfwit idiot idiots imbecile jerk moron morons scum",
    0.4: "coward dumb fool liar loser losers pathetic stupid",
    0.2: "clown creep disgusting filth freak garbage pig trash ugly useless vermin worthless",
}
THREAT_PROBABILITY = 0.95

_TOKEN = re.compile(r"\w+(?:'t)?|[\"“”«»]")
_CLAUSE = re.compile(r"[^.!?;\n]+|\n")


@dataclass(frozen=True)
class Grammar:
    """Pattern weights and the scope of a cue in tokens (``reach``)."""

    aimed_insult: float = 2.5
    unaimed_threat: float = 0.1
    violence_without_intent: float = 0.15
    negated: float = 0.1
    reported: float = 0.2
    reach: int = 4

    def compile(self) -> Transducer:
        """Compose the five transducers into one."""
        transducers = (
            self._insult(),
            self._threat(),
            self._negation(),
            self._reported(),
            self._target(),
        )
        return reduce(Transducer.compose, transducers)

    def _insult(self) -> Transducer:
        def transition(state: int, symbol: str) -> Iterator[Arc]:
            yield Arc(symbol, 1.0, state)
            if symbol == SLUR:
                yield Arc(INSULT, 1.0, state)

        return Transducer.build(ALPHABET, 0, transition)

    def _threat(self) -> Transducer:
        def transition(scope: int, symbol: str) -> Iterator[Arc]:
            next_scope = self._scope_after(scope, symbol == INTENT)
            yield Arc(symbol, 1.0, next_scope)
            if symbol == VIOLENCE:
                yield Arc(
                    THREAT, 1.0 if scope else self.violence_without_intent, next_scope
                )

        return Transducer.build(ALPHABET, 0, transition)

    def _negation(self) -> Transducer:
        def transition(scope: int, symbol: str) -> Iterator[Arc]:
            weight = self.negated if scope and symbol in MATCHES else 1.0
            # A pronoun starts a new statement and ends the negation scope, as in "no, you idiot".
            next_scope = (
                0 if symbol == TARGET else self._scope_after(scope, symbol == NEGATION)
            )
            yield Arc(symbol, weight, next_scope)

        return Transducer.build(ALPHABET, 0, transition)

    def _reported(self) -> Transducer:
        def transition(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
            is_reported, in_quote = state
            weight = self.reported if any(state) and symbol in MATCHES else 1.0
            yield Arc(
                symbol,
                weight,
                (is_reported or symbol == REPORT, in_quote != (symbol == QUOTE)),
            )

        return Transducer.build(ALPHABET, (False, False), transition)

    def _target(self) -> Transducer:
        def transition(
            state: tuple[str | None, bool, int], symbol: str
        ) -> Iterator[Arc]:
            match, is_targeted, scope = state
            if symbol not in MATCHES:
                is_targeted = is_targeted or bool(match and scope and symbol == TARGET)
                next_scope = self._scope_after(scope, symbol == TARGET and not match)
                yield Arc(symbol, 1.0, (match, is_targeted, next_scope))
            elif not match:
                yield Arc(symbol, 1.0, (symbol, scope > 0, self.reach))

        final_weights = {
            (INSULT, True): self.aimed_insult,
            (INSULT, False): 1.0,
            (THREAT, True): 1.0,
            (THREAT, False): self.unaimed_threat,
        }
        return Transducer.build(
            ALPHABET,
            (None, False, 0),
            transition,
            lambda s: final_weights.get(s[:2], 0.0),
        )

    def _scope_after(self, scope: int, is_cue: bool) -> int:
        return self.reach if is_cue else max(scope - 1, 0)


class Clause(NamedTuple):
    """A matched clause with code point offsets. Evidence ``e`` maps to probability ``1 - exp(-e)``."""

    start: int
    end: int
    kind: str
    evidence: float


class ClauseMatcher:
    """Runs the compiled grammar on clauses that contain an insult or violence term."""

    def __init__(self, insults: Mapping[str, float], grammar: Grammar):
        self._machine = grammar.compile()
        cues = {
            word: symbol for symbol, words in CUES.items() for word in words.split()
        }
        self._classes = dict.fromkeys(insults, SLUR) | cues
        probabilities = {
            **insults,
            **dict.fromkeys(CUES[VIOLENCE].split(), THREAT_PROBABILITY),
        }
        self._evidence = {
            word: -math.log1p(-min(p, 0.9999)) for word, p in probabilities.items()
        }

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield matched clauses in order. Quotations can span clauses but end at a newline."""
        if all(
            self._evidence.keys().isdisjoint(tokens_of(chunk))
            for chunk in split_into_chunks(text)
        ):
            return
        in_quote = False
        for clause in _CLAUSE.finditer(text):
            tokens = ['"'] * (in_quote and clause[0] != "\n") + tokens_of(clause[0])
            symbols = [self._classes.get(token, WORD) for token in tokens]
            in_quote = symbols.count(QUOTE) % 2 == 1
            if SLUR in symbols or VIOLENCE in symbols:
                scores = self._forward(tokens, symbols)
                yield Clause(
                    *clause.span(), max(scores, key=scores.get), sum(scores.values())
                )

    def _forward(
        self, tokens: Sequence[str], symbols: Sequence[str]
    ) -> dict[str, float]:
        """Sum the weights of accepting paths per match kind using the forward algorithm."""
        paths = {(0, None): 1.0}
        for token, symbol in zip(tokens, symbols):
            next_paths = defaultdict(float)
            for (state, kind), weight in paths.items():
                for output, arc_weight, next_state in self._machine.arcs[state][symbol]:
                    if output in MATCHES:
                        next_paths[next_state, output] += (
                            weight * arc_weight * self._evidence[token]
                        )
                    else:
                        next_paths[next_state, kind] += weight * arc_weight
            paths = next_paths
        scores = dict.fromkeys(MATCHES, 0.0)
        for (state, kind), weight in paths.items():
            if kind:
                scores[kind] += weight * self._machine.finals[state]
        return scores


def seed_insults() -> dict[str, float]:
    """Return the prior toxicity probability of each built-in insult."""
    return {word: p for p, words in SEED_INSULTS.items() for word in words.split()}


def tokens_of(text: str) -> list[str]:
    """Tokenise text into lowercase words and quotation marks."""
    return _TOKEN.findall(text.lower().replace("’", "'"))
