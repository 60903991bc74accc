"""Synthetic annotated sentences for training the default recogniser without real personal data.

In a template, a `{placeholder}` is expanded from `_TEMPLATES` and `#` is a random digit. A placeholder listed in
`KINDS` is annotated as a span.
"""

from __future__ import annotations

import random
import re
import string

from tillhouse.llm.pii.patterns import Span

# `mailbox` is an obfuscated (spelled-out) email address; `telephone` is a phone number without a country code.
KINDS = ("address", "birthdate", "mailbox", "name", "secret", "ssn", "telephone")

# Pipe-separated alternatives for each placeholder: entities, their context phrases, and non-PII hard negatives.
_TEMPLATES = {
    "address": "{house} {Word} {street}|{house} {Word} {Word} {street}|{house} {Word} {street}, {Word}, {AB} #####"
    "|{house} rue {Word}|{house} avenue {Word}|Calle {Word} {house}|{Word} Straße {house}",
    "birthdate": "{year}-0#-1#|1#/0#/{year}|2#.0#.{year}|{month} 1#, {year}|# {month} {year}",
    "mailbox": "{word} [at] {word} [dot] {tld}|{word}(at){word}(dot){tld}|{word}.{word} [at] {word}.{tld}"
    "|{word} at {word} dot {tld}",
    "name": "{given} {Word}|{Word} {Word}|{Word} {Word}|{given} {A}. {Word}|{given} {Word}-{Word}|{Word}",
    "secret": "{hex}|{hex}|{base62}|{letters}##|{Word}##!",
    "ssn": "###-##-####",
    "telephone": "(###) ###-####|###-###-####|###.###.####|0### ### ####|0# ## ## ## ##",
    "mention": "{title} {name}|{title} {name}|{naming} {name}|{naming} {name}|{address}|lives at {address}"
    "|address: {address}|{birth} {birthdate}|{birth} {birthdate}|{mailbox}|write to {mailbox}|{ssn}|SSN: {ssn}"
    '|{telephone}|call {telephone}|{setting}={secret}|{setting}: {secret}|{setting} = "{secret}"'
    "|{setting}='{secret}'|{setting} = {secret}|Bearer {secret}|{secret:issued}|{secret:issued}",
    "issued": "AKIA{BASE36}|ghp_{base62}|sk-{base62}|sk_live_{base62}|xoxb-##########-{base62}",
    "harmless": "{year}-0#-1#|1#/0#/{year}|on {month} 1#, {year}|# {month} {year}|in {year}|Version #.#|v#.##.#"
    "|{AB} {AB}-{AB} #.#|Copyright (c) {year} {Word} {Word}|{Word} {Word}|{Word} {Word} {Word}|{house} {word}"
    "|{house} {Word} {Word}|$##.##|##%|#,###,###|1#:##|ISBN ###-#-###-#####-#|pages ###-###|{year}-{year}|####"
    '|commit {hex}|{hex}|{word}={word}|{word} = "{word}"|{word}: {Word}|{word}=##|https://{word}.{tld}/{word}/###'
    "|{word}.##@{word}#.{word}.{tld}|##.###.##.###|################|{setting} {word}|{word}_{word}|({word})|{street}",
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora",
    "naming": "my name is|Name:|signed by|Regards,|patient|ich heiße|je m'appelle|me llamo",
    "given": "James|Mary|John|Linda|Robert|Susan|David|Sarah|Maria|Carlos|Pierre|Hans|Ahmed|Fatima|Priya|Yuki",
    "street": "Street|Avenue|Road|Lane|Drive|Boulevard|Court|Ave|Rd|Blvd",
    "house": "#|##|###|####",
    "birth": "born|born on|DOB:|date of birth:|birthday|geboren am|nacido el",
    "year": "19##|200#|201#|202#",
    "month": "January|February|March|April|May|June|July|August|September|October|November|December",
    "setting": "password|passwd|pwd|token|secret|api_key|apikey|access_token|secret_key|PASSWORD|API_KEY",
    "tld": "com|org|net|edu",
    "common": "the|of|and|to|a|in|is|on|at|by|for|with|was|it|my|name|de|la|le|el|en|der|die|und|ist|am|me",
    "filler": "{word}|{word}|{word}|{common}|{common}|{common}|{word},|{word}. {Word}|{word}.\n{Word}|{Word}"
    "|{word}{sign}|{WORD}|{word}. {Word}. {Word}|{WORD}! {WORD}!!|{common} {word} {common} {word} {common}"
    "|{Word} {Word} {Word} {Word}",
    "word": "{letters}|{letters}|{letters}|{common}",
}
# Placeholders filled with random characters: (alphabet, minimum length, maximum length).
_RANDOM_FIELD_SPECS = {
    "letters": (string.ascii_lowercase + "éü", 2, 12),
    "WORD": (string.ascii_uppercase, 2, 20),
    "A": (string.ascii_uppercase, 1, 1),
    "AB": (string.ascii_uppercase, 2, 2),
    "sign": (string.punctuation, 1, 3),
    "hex": ("0123456789abcdef", 12, 40),
    "base62": (string.ascii_letters + string.digits, 16, 40),
    "BASE36": (string.ascii_uppercase + string.digits, 16, 16),
}


def _write(template: str, rng: random.Random, text: str, spans: list[Span]) -> str:
    """Return `text` with the expanded template appended, adding its entity spans to `spans`."""
    for i, token in enumerate(re.split(r"\{([\w:]+)\}", template)):
        placeholder, _, variant = token.partition(":")
        if i % 2 == 0:
            text += re.sub("#", lambda _: rng.choice(string.digits), token)
        elif placeholder == "Word":
            text += _write("{word}", rng, "", []).capitalize()
        elif placeholder in _RANDOM_FIELD_SPECS:
            alphabet, min_length, max_length = _RANDOM_FIELD_SPECS[placeholder]
            text += "".join(
                rng.choices(alphabet, k=rng.randint(min_length, max_length))
            )
        else:
            start = len(text)
            text = _write(
                rng.choice(_TEMPLATES[variant or placeholder].split("|")),
                rng,
                text,
                spans,
            )
            if placeholder in KINDS:
                spans.append((placeholder, start, len(text)))
    return text


def generate_examples(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate annotated sentences, each with one entity and one hard negative among filler words."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        placeholders, spans = [
            "{mention}",
            "{harmless}",
            *["{filler}"] * rng.randint(2, 9),
        ], []
        rng.shuffle(placeholders)
        template = "".join(
            placeholder + rng.choice((" ", " ", " ", " ", " ", ", ", ". "))
            for placeholder in placeholders
        )
        examples.append((_write(template, rng, "", spans), spans))
    return examples
