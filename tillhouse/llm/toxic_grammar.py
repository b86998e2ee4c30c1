"""A grammar for toxic clauses, composed from five weighted transducers over word classes."""

from __future__ import annotations

from functools import partial, reduce

from tillhouse.llm.transducers import Transducer

# Fixed word classes in English, German, French and Spanish. The insult lexicon is learned, starting
# from SEED_INSULTS.
WORD_CLASSES = {
    "harm": """kill murder stab shoot strangle hurt beat punch destroy burn
        töten umbringen erschießen verprügeln tuer frapper égorger matar matarte golpear""",
    "intent": """will shall gonna going should i'll we'll werde werden vais allons voy vamos""",
    "target": """you your you're yourself he she him her they them
        du dich dir ihr euch tu te toi vous tú usted eres""",
    "negation": """not no never nobody isn't aren't wasn't don't won't wouldn't
        nicht kein keine niemals pas jamais nunca""",
    "report": """said says wrote writes called claimed quoted reported
        sagte schrieb nannte dit écrit dijo escribió llamó""",
    "filler": """a an the is are was were be so such very really ever
        ein eine ist bist un une una es est""",
    "quote": '" “ ” „ « »',
    "pause": ", :",
}
SEED_INSULTS = """
    asshole bastard clown cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic
    scum stupid trash worthless arschloch dummkopf trottel abruti connard crétin imbécile
    estúpido idiota imbécil
""".split()
CLAUSE_DELIMITERS = ".!?;\n"

MATCH_LABELS = ("abuse", "threat")
ALPHABET = ("word", "insult", *WORD_CLASSES, *MATCH_LABELS)

_build_transducer = partial(Transducer.from_rules, ALPHABET)

# An insult is either labelled as the clause's match or treated as filler so another can match.
INSULT = _build_transducer(
    {"open": 1.0},
    [
        ("open", "insult", "abuse", 1.0, "open"),
        ("open", "insult", "filler", 1.0, "open"),
    ],
)

# A harm verb gets a high threat weight only after an intent word.
THREAT = _build_transducer(
    {"idle": 1.0, "intending": 1.0},
    [
        ("idle", "intent", "filler", 1.0, "intending"),
        ("idle", "harm", "threat", 0.2, "idle"),
        ("idle", "harm", "word", 1.0, "idle"),
        ("intending", "harm", "threat", 0.9, "intending"),
        ("intending", "harm", "word", 1.0, "intending"),
    ],
)

# Negation scope extends across fillers and pronouns, and ends at the next ordinary word or pause.
NEGATION = _build_transducer(
    {"plain": 1.0, "negated": 1.0},
    [
        ("plain", "negation", "negation", 1.0, "negated"),
        ("negated", "word", "word", 1.0, "plain"),
        ("negated", "pause", "pause", 1.0, "plain"),
        *(("negated", label, label, 0.1, "plain") for label in MATCH_LABELS),
    ],
)

# Down-weight matches inside quotes or after a reporting verb, as they are not the author's words.
REPORTED_SPEECH = _build_transducer(
    {"own": 1.0, "quoted": 1.0, "reported": 1.0},
    [
        ("own", "report", "report", 1.0, "reported"),
        ("own", "quote", "quote", 1.0, "quoted"),
        ("quoted", "quote", "quote", 1.0, "own"),
        *(
            (state, label, label, 0.25, state)
            for state in ("quoted", "reported")
            for label in MATCH_LABELS
        ),
    ],
)

# Require exactly one match per clause, and weight it higher if the clause has a target.
TARGET = _build_transducer(
    {"start": 0.0, "addressed": 0.0, "abuse": 0.7, "threat": 0.2, "aimed": 1.0},
    [
        ("start", "target", "target", 1.0, "addressed"),
        *(("start", label, label, 1.0, label) for label in MATCH_LABELS),
        *(("addressed", label, label, 1.0, "aimed") for label in MATCH_LABELS),
        *((label, "target", "target", 1.0, "aimed") for label in MATCH_LABELS),
        *(
            (state, label, label, 0.0, state)
            for state in (*MATCH_LABELS, "aimed")
            for label in MATCH_LABELS
        ),
    ],
)

GRAMMAR = reduce(
    Transducer.compose, [INSULT, THREAT, NEGATION, REPORTED_SPEECH, TARGET]
)
