"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers rewrite a clause's symbols and add weights. They are composed into a single
transducer in which negation cancels abuse, reported speech discounts it, threats and insults add
weight, and a target adds more. A clause's score is the sum of the weights along its path, so "you
idiot" scores high, "he called me an idiot" low, and "you are not an idiot" zero.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# Symbols a lexicon assigns to words and punctuation, followed by those only transducers emit.
SYMBOLS = (
    *("word", "link", "target", "victim", "possessive", "kin"),
    *("negation", "report", "intent", "modal"),
    *("insult", "mild", "harm", "doom", "pause", "quote", "end"),
    *("denied", "cited", "threat"),
)
# A clause with none of these symbols scores zero.
ABUSE_SYMBOLS = frozenset({"insult", "mild", "harm", "doom"})

PUNCTUATION = {"end": ".!?;\n。！？", "pause": ",:()—", "quote": '"“”„«»'}

# Closed word classes and unambiguous abuse in English, German, French and Spanish. "victim" is an
# object pronoun that precedes its verb. "intent" is first-person, while "modal" takes any subject.
# "harm" verbs are transitive, and "doom" verbs are intransitive.
SEED_WORDS = {
    "link": "a an the am is are was were be re s t m such so very really just all to think go "
    "bist seid sind ist ein eine einen es êtes est un une eres son una tan",
    "target": "you yourself yourselves du ihr tu toi tú usted ustedes",
    "victim": "dich euch te vous os",
    "possessive": "your",
    "kin": "family wife husband mother father son daughter child children kids parents",
    "negation": "not never no don doesn didn isn aren wasn weren won wouldn "
    "nicht nie kein keine keinen pas jamais nunca",
    "report": "said says called calls calling told wrote shouted yelled claimed "
    "sagte nannte schrieb dit traité écrit dijo llamó escribió",
    "intent": "want wanna werde werden vais allons voy vamos",
    "modal": "will ll gonna going shall should",
    "insult": "idiot idiots moron morons imbecile asshole bastard dumbass scumbag "
    "arschloch dummkopf trottel connard imbécile abruti idiota imbécil gilipollas",
    "mild": "stupid dumb ugly fool jerk dumm blöd stupide estúpido tonto",
    "harm": "kill murder hurt stab shoot strangle töten umbringen erschießen "
    "tuer frapper étrangler matar apuñalar",
    "doom": "die suffer bleed",
}

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer in which state 0 is initial and every state is final.

    ``arcs[state][symbol]`` holds the next state, the output symbol and the weight.
    """

    arcs: list[dict[str, Arc]]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, str], Arc]
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start`` via ``transition``."""
        states, arcs = [start], []
        while len(arcs) < len(states):
            state_arcs = {
                symbol: transition(states[len(arcs)], symbol) for symbol in SYMBOLS
            }
            states += dict.fromkeys(
                dest for dest, _, _ in state_arcs.values() if dest not in states
            )
            arcs.append(
                {
                    symbol: (states.index(dest), *rest)
                    for symbol, (dest, *rest) in state_arcs.items()
                }
            )
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. Weights are summed."""

        def transition(states: tuple[int, int], symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight + second_weight,
            )

        return Transducer.of((0, 0), transition)

    def run(self, symbols: Iterable[str]) -> tuple[list[str], float]:
        """Return the output symbols and total path weight for an input sequence."""
        state, output, total_weight = 0, [], 0.0
        for symbol in symbols:
            state, output_symbol, weight = self.arcs[state][symbol]
            output.append(output_symbol)
            total_weight += weight
        return output, total_weight


def build_transducers() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    return [
        Transducer.of(False, _negation_transition),
        Transducer.of("direct", _reported_speech_transition),
        Transducer.of("opening", _threat_transition),
        Transducer.of(False, _insult_transition),
        Transducer.of((False, False), _target),
    ]


def build_grammar() -> Transducer:
    """Compose all transducers into one."""
    return reduce(Transducer.then, build_transducers())


def _negation_transition(negated: bool, symbol: str) -> Arc:
    """Cancel abuse within the scope of a negation, which extends across function words only."""
    if negated and symbol in ABUSE_SYMBOLS:
        return True, "denied", 0
    scope_continues = negated and symbol in {
        "link",
        "target",
        "victim",
        "possessive",
        "intent",
        "modal",
    }
    return symbol == "negation" or scope_continues, symbol, 0


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Discount abuse inside quotes or after a reporting verb by marking it as cited."""
    if symbol == "quote":
        return "direct" if voice == "quoted" else "quoted", symbol, 0
    if voice != "direct" and symbol in ABUSE_SYMBOLS:
        return voice, "cited", 0.2 if symbol == "insult" else 0
    return "indirect" if (voice, symbol) == ("direct", "report") else voice, symbol, 0


_THREAT_TRANSITIONS = {
    ("idle", "pause"): "opening",
    ("idle", "intent"): "intending",
    ("idle", "modal"): "intending",
    ("idle", "target"): "addressed",
    ("idle", "victim"): "singled out",
    ("idle", "possessive"): "related",
    ("opening", "harm"): "urging",
    ("intending", "harm"): "planning",
    ("intending", "victim"): "cornered",
    ("planning", "possessive"): "closing in",
    ("singled out", "intent"): "cornered",
    ("related", "kin"): "addressed",
    ("addressed", "modal"): "foretold",
    ("foretold", "harm"): "urging",
}
# Examples, in order: "Kill yourself", "I will kill you", "I will kill your son", "te voy a matar"
# and "you will die".
_THREAT_WEIGHTS = {
    ("urging", "target"): 1.5,
    ("planning", "target"): 2.5,
    ("closing in", "kin"): 2.5,
    ("cornered", "harm"): 2.5,
    ("foretold", "doom"): 1.5,
}


def _threat_transition(state: str, symbol: str) -> Arc:
    """Score harm as a threat only if it is imperative or in the future, and targets a person."""
    if (state, symbol) in _THREAT_WEIGHTS:
        return "idle", "threat", _THREAT_WEIGHTS[state, symbol]
    if symbol == "link":
        return state, symbol, 0
    fallback_state = _THREAT_TRANSITIONS.get(("idle", symbol), "idle")
    return _THREAT_TRANSITIONS.get((state, symbol), fallback_state), symbol, 0


def _insult_transition(insulted: bool, symbol: str) -> Arc:
    """Score the first insult in a clause at full weight and later ones at half weight."""
    if symbol not in {"insult", "mild"}:
        return insulted, symbol, 0
    return True, "insult", (1.0 if symbol == "insult" else 0.4) / (2 if insulted else 1)


def _target(seen: tuple[bool, bool], symbol: str) -> Arc:
    """Add weight once per clause that has both an addressee and an insult, in either order."""
    next_state = (
        seen[0] or symbol in {"target", "victim", "possessive"},
        seen[1] or symbol == "insult",
    )
    return next_state, symbol, 0.75 if all(next_state) and not all(seen) else 0
