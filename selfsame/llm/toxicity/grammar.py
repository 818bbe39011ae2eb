"""Toxicity grammar composed from five small transducers over token classes.

The first two detect insults and threats. The others reweight each match by context: up if it targets a person,
down if it is negated or in reported speech. Integer states count the tokens remaining in a scope.
"""

from functools import reduce

from selfsame.llm.toxicity.transducers import Arc, Transducer, compose, build_transducer

# Token classes for words and punctuation.
WORD = "word"
INSULT = "insult"
BOOSTER = "booster"
INTENT = "intent"
HARM = "harm"
PERSON = "person"
SELF = "self"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
BREAK = "break"

# Output symbols emitted on the last token of a match.
ABUSE, THREAT = MATCHES = ("abuse", "threat")

CLAUSE_ENDS = (STOP, BREAK)

# Built-in English words and punctuation per class. Additional insults, in any language, are learned from labels.
WORDS_BY_SYMBOL = {
    INSULT: """asshole bastard bitch coward cretin dimwit dumb dumbass fool freak halfwit idiot idiots imbecile jerk
        loser losers lowlife moron morons pathetic scum scumbag stupid vermin worthless""".split(),
    BOOSTER: "absolute bloody complete damn filthy fucking such total utter".split(),
    INTENT: "going gonna i'll must shall should we'll will".split(),
    HARM: "beat burn choke destroy hang hurt kill murder punch rape shoot stab strangle".split(),
    PERSON: "he he's her him she she's them they they're u you you're your".split(),
    SELF: "yourself yourselves".split(),
    NEGATION: "ain't aren't can't cannot didn't doesn't don't isn't never no nobody not wasn't won't wouldn't".split(),
    REPORT: "alleged called claimed claims quoted replied reported said says shouted testified told wrote".split(),
    QUOTE: ['"', "“", "”", "„", "«", "»"],
    PAUSE: [","],
    STOP: [".", "!", "?", ";", "but"],
    BREAK: ["\n"],
}

ALPHABET = (WORD, *WORDS_BY_SYMBOL, *MATCHES)

# Number of tokens in the scope of an intent, target or negation.
SCOPE_LENGTH = 4

# Arc weights. A standalone insult has weight 1.
BOOSTED = 1.5
THREATENED = 5.0
AIMED = 3.0
DENIED = 0.02
REPORTED = 0.05


def insult(boosted: bool, symbol: str) -> Arc:
    """Match an insult, upweighting it if it directly follows a booster or another insult."""
    if symbol == INSULT:
        return Arc(True, ABUSE, BOOSTED if boosted else 1.0)
    return Arc(symbol == BOOSTER, symbol)


def threat(state: tuple[int, bool], symbol: str) -> Arc:
    """Match an intent followed by a harm verb and a person, or a harm verb followed by a ``SELF`` pronoun."""
    intent_scope, after_harm = state
    if after_harm and (symbol == SELF or (symbol == PERSON and intent_scope)):
        return Arc((0, False), THREAT, THREATENED)
    return Arc((_next_scope(intent_scope, symbol, INTENT), symbol == HARM), symbol)


def target(scope: int, symbol: str) -> Arc:
    """Upweight an insult as targeted if it closely follows a reference to a person."""
    return Arc(
        _next_scope(scope, symbol, PERSON),
        symbol,
        AIMED if scope and symbol == ABUSE else 1.0,
    )


def negation(scope: int, symbol: str) -> Arc:
    """Downweight a match within the scope of a negation. A comma ends the scope."""
    next_scope = 0 if symbol == PAUSE else _next_scope(scope, symbol, NEGATION)
    return Arc(next_scope, symbol, DENIED if scope and symbol in MATCHES else 1.0)


def reported_speech(opened_by: str | None, symbol: str) -> Arc:
    """Downweight a match that follows a reporting verb in the same clause or an open quote on the same line."""
    if symbol == QUOTE:
        return Arc(None if opened_by == QUOTE else QUOTE, symbol)
    if symbol == BREAK or (symbol == STOP and opened_by == REPORT):
        return Arc(None, symbol)
    if symbol == REPORT:
        return Arc(opened_by or REPORT, symbol)
    return Arc(opened_by, symbol, REPORTED if opened_by and symbol in MATCHES else 1.0)


def _next_scope(scope: int, symbol: str, trigger: str) -> int:
    if symbol == trigger:
        return SCOPE_LENGTH
    return 0 if symbol in CLAUSE_ENDS else max(scope - 1, 0)


def build_grammar() -> Transducer:
    """Compose the five transducers into one that makes a single transition per token."""
    cascade = [
        (insult, False),
        (threat, (0, False)),
        (target, 0),
        (negation, 0),
        (reported_speech, None),
    ]
    return reduce(
        compose,
        (
            build_transducer(transition, start_state, ALPHABET)
            for transition, start_state in cascade
        ),
    )
