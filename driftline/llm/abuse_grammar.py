"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers over word classes.

The first two tag insults and threats as attacks. The next two down-weight attacks that are negated or in reported
speech. The last accepts a clause with exactly one tagged attack and weights it by whether it has a target.
The best path therefore identifies the clause's most severe attack:

    you are an idiot            1.5      he said you are an idiot    0.45
    a stupid mistake            0.5      you are not an idiot        0.15
    i will kill you             2.25     kill the process            0.05
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from driftline.llm.transducers import Arc, Matcher, Transducer, compose

INSULT = "insult"
VIOLENCE = "violence"
QUOTE = "quote"
WORD = "word"
ATTACK = "attack"

# Words in each class, in English, German, French and Spanish. Words that are insults only in some
# communities are omitted and left to be learned during training.
LEXICON = {
    INSULT: "asshole bastard bitch cretin dumb dumbass fool freak idiot idiots imbecile jerk loser losers moron "
    "morons scum stupid vermin "
    "abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile ordure "
    "cabrón escoria estúpido idiota imbécil",
    VIOLENCE: "beat burn destroy hang hurt kill murder punch shoot stab strangle "
    "erschießen töten umbringen frapper tuer matar mataré matarte",
    "intent": "gonna going ll shall should will werde werden vais allons voy vamos",
    "intensifier": "absolute bloody complete fucking such total utter verdammter sale maldito",
    "target": "you your yourself u he she they him her them dich dir du ihr toi tu vous eres ti tú usted",
    "negator": "not never no nobody neither nor hardly nicht nie kein keine pas jamais nunca",
    "report": "said says told wrote writes called calls claimed claims quoted alleged "
    "sagte nannte dit écrit dijo llamó",
    "contrast": "but however yet aber sondern mais pero sino",
}

# Scope of each cue, as the number of following words it applies to.
_INTENSIFIER_REACH = 2
_INTENT_REACH = 3
_NEGATION_REACH = 3
_TARGET_REACH = 5


def build_abuse_matcher() -> Matcher:
    cascade = [
        Transducer(0, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
        Transducer(
            ("before", 0),
            _target_arcs,
            lambda state: {"before": 0.0, "after": 0.5, "aimed": 1.5}[state[0]],
        ),
    ]
    return Matcher(reduce(compose, cascade), [*LEXICON, QUOTE, WORD])


def _insult_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Yield arcs that optionally tag an insult as the attack, with a higher weight after an intensifier."""
    if symbol == INSULT:
        yield ATTACK, 0, 1.25 if reach else 1.0
    yield symbol, (
        _INTENSIFIER_REACH if symbol == "intensifier" else max(reach - 1, 0)
    ), 1.0


def _threat_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Yield arcs that optionally tag a violent verb as the attack, with a low weight unless after an intent cue."""
    if symbol == VIOLENCE:
        yield ATTACK, 0, 1.5 if reach else 0.1
    yield symbol, _INTENT_REACH if symbol == "intent" else max(reach - 1, 0), 1.0


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Yield arcs that heavily down-weight an attack in a negator's scope. A word like "but" ends the scope early."""
    next_state = {"negator": _NEGATION_REACH, "contrast": 0}.get(
        symbol, max(reach - 1, 0)
    )
    yield symbol, next_state, 0.1 if symbol == ATTACK and reach else 1.0


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Yield arcs that down-weight an attack in quotes, or after a reporting verb and before any contrast word."""
    is_reported, is_quoted = state
    next_state = (
        symbol == "report" or (is_reported and symbol != "contrast"),
        is_quoted != (symbol == QUOTE),
    )
    yield symbol, next_state, (
        0.3 if symbol == ATTACK and (is_reported or is_quoted) else 1.0
    )


def _target_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Yield arcs that accept a single attack and track whether a person is mentioned shortly before or after it."""
    phase, reach = state
    if symbol == ATTACK:
        if phase == "before":
            yield symbol, ("aimed", 0) if reach else ("after", _TARGET_REACH), 1.0
    elif symbol == "target" and phase == "before":
        yield symbol, (phase, _TARGET_REACH), 1.0
    elif symbol == "target" and reach:
        yield symbol, ("aimed", 0), 1.0
    else:
        yield symbol, (phase, max(reach - 1, 0)), 1.0
