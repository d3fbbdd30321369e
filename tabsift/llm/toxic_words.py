"""Default toxicity lexicon and the character mappings used to normalize obfuscated text before matching."""

# English insults with severity weights from 0 to 1. A trailing * matches one or more additional letters.
INSULTS = {
    "asshol*": 1.0,
    "bastard": 0.9,
    "bastards": 0.9,
    "bitch": 1.0,
    "bitches": 1.0,
    "clown": 0.6,
    "clowns": 0.6,
    "cretin": 0.9,
    "disgusting": 0.6,
    "dumb": 0.6,
    "dumbass": 1.0,
    "fuck": 1.0,
    "fuck*": 1.0,
    "go to hell": 0.9,
    "idiot": 1.0,
    "idiot*": 1.0,
    "imbecil*": 1.0,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser": 0.8,
    "losers": 0.8,
    "moron": 1.0,
    "moronic": 1.0,
    "morons": 1.0,
    "pathetic": 0.6,
    "piece of shit": 1.0,
    "scum": 0.9,
    "scumbag": 1.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.6,
    "worthless": 0.7,
}

# Benign phrases that contain a lexicon term.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash cans",
    "trash collection",
)

# Lowercase Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сς",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Leetspeak substitutions for letters. "1" can also represent "l".
DIGIT_SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTES = {"@": "a", "$": "s", "!": "i"}
