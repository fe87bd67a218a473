"""Generate labelled PII training examples by inserting synthetic phrases into text from an unlabelled corpus."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from twinledger.llm.entity_tagger import Example
from twinledger.llm.spans import Span

# Common words of each class, in English, German, French and Spanish.
_LEXICON = {
    "given": (
        "Ahmed Alice Anna Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Fatima "
        "George Hans Ivan James Jane Javier Jean Jennifer John José Juan Julia Karen Klaus Laura Linda Lucas Luis "
        "Maria Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia Stefan "
        "Susan Thomas Wei William Yuki"
    ),
    "family": (
        "Bernard Brown Chen Davis Dubois Fernández Fischer García González Ivanov Johnson Jones Khan Kim López "
        "Martin Miller Moreau Müller Nguyen Patel Rodríguez Rossi Schmidt Silva Singh Smith Tanaka Taylor Wang "
        "Weber Williams Wilson"
    ),
    "title": "Mr. Mr Mrs. Mrs Ms. Miss Dr. Dr Prof. Herr Frau Monsieur Madame Mme Señor Señora Sr. Sra.",
    "street": "Street St. Road Rd. Avenue Ave. Lane Drive Boulevard Court Square",
    "month": "January February March April May June July August September October November December",
    "thing": "License Foundation University Project Edition Company Bank Museum Times River City Public General Open",
}
_WORDS_BY_CLASS = {name: words.split() for name, words in _LEXICON.items()}
WORD_CLASSES = {
    word.lower().rstrip("."): name
    for name, words in _WORDS_BY_CLASS.items()
    for word in words
}

# Template syntax: <kind:...> is an entity, (a|b) a choice, {class} a word from that class, {new} a random
# out-of-vocabulary name, # a digit and @ an uppercase letter.
_NAME_TEMPLATES = (
    "{title} <name:({family}|{new}|{new} {new}|{given} {new})>(|,|.)",
    "<name:{given} ({family}|{new}|@. {family})>(|,|.|'s)",
    "(my name is|My name is|Name:|signed by|mein Name ist|je m'appelle|me llamo) <name:({new} {new}|{given})>(|,|.)",
    "(Dear|Regards,|Sincerely,|patient|Attn:) <name:({new} {new}|{new}|{given}|{new} {family})>(|,|.)",
)
_PERSONAL_DETAIL_TEMPLATES = (
    "(lives at |Address: |send it to ||)<address:(#|##|###|####) ({new}|{family}|{new} {new}) {street}>(|,)",
    "(call |phone: |Tel. |mobile ||)<local_phone:(###-###-####|[###] ###-####|###.###.####)>(|,|.)",
    "(call|Phone:|Tel.|mobile|fax|Telefon|téléphone|teléfono) <local_phone:(###-####|0### #######|##########)>(|,|.)",
    "(SSN |SSN: |social security number ||)<identifier:###-##-####>(|,|.)",
    "(passport|Passport:|passport number|licence no.|DNI|Personalausweis) <identifier:(@########|########@|#########)>",
    "(born on|born|DOB:|date of birth:|birthday|geboren am|née le|nacido el) "
    "<birth_date:(19##-##-##|##/##/19##|##.##.19##|## {month} 19##|{month} ##, 19##|# {month} 19##)>(|,|.)",
)
_NEGATIVE_TEMPLATES = (
    "(the |in |from |at |by |is ||)({new}|{new} {new}|{new} {thing}|{thing} {thing}|@@@ {thing})(|,|.)",
    "({new} {new} {new} {new} {new} {new} {new} {new}|{new} {new} {new} {new}|@@@@@@ @@@@ @@@@@@@|@@-@@|@@@@@)(|,|.)",
    "(released on|on|updated|since|Date:) (19##-##-##|##/##/20##|##.##.19##|## {month} 19##|{month} ##, 20##)(|,|.)",
    "(order|invoice no.|item number|part|total|page) (#########|##########|@########|###-####|####|##|#)(|,|.)",
    "(Version|version|chapter|Figure) (#.#|#.##.#|#|##)(|,|.)",
    "(#|##|###|####) ({new}|{thing}|people|items)(|,|.)",
    "(the name is long|dear to us|a patient reader|call it off|born free|the main road|Dear Customer,|we may miss it)",
)
_FILLER_WORDS = "the a of and to in is it that was for on with as they we said will have not but from also asked".split()
_ENTITY_MARKUP_PATTERN = re.compile(r"<(\w+):([^>]*)>")
_BACKGROUND_WORDS = 60


def generate_training_examples(
    background_texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples by inserting PII phrases, hard negatives and repeat mentions into background excerpts.

    A repeat mention has no context cues, so it can only be classified through its link to the original mention.
    The background texts are assumed to contain no PII.
    """
    rng = random.Random(seed)
    tokenized_texts = [words for text in background_texts if (words := text.split())]
    return [_generate_example(rng, tokenized_texts) for _ in range(n_examples)]


def _generate_example(
    rng: random.Random, tokenized_texts: Sequence[list[str]]
) -> Example:
    words = (
        rng.choice(tokenized_texts)
        if rng.random() < len(tokenized_texts) / (len(tokenized_texts) + 100)
        else _generate_background_sentences(rng)
    )
    start = rng.randrange(max(len(words) - _BACKGROUND_WORDS, 0) + 1)
    parts = [
        re.sub("[<>]", "|", word) for word in words[start : start + _BACKGROUND_WORDS]
    ]
    parts = parts[: rng.choice([0, 4, *8 * [_BACKGROUND_WORDS]])]
    name_templates = rng.sample(_NAME_TEMPLATES, rng.randint(0, 2))
    detail_templates = rng.sample(_PERSONAL_DETAIL_TEMPLATES, rng.randint(0, 1))
    for template in [
        *name_templates,
        *detail_templates,
        *rng.sample(_NEGATIVE_TEMPLATES, 2),
    ]:
        phrase = _fill_template(rng, template)
        for part in [phrase, *_generate_repeat_mentions(rng, phrase)]:
            parts.insert(rng.randint(0, len(parts)), part)
    return _parse_entity_markup(" ".join(parts))


def _generate_background_sentences(rng: random.Random) -> list[str]:
    """Generate fallback background text from filler and random words, for when the corpus is too small."""
    vocabulary = [*_FILLER_WORDS, *(_generate_random_word(rng) for _ in _FILLER_WORDS)]
    sentences = (
        " ".join(rng.choices(vocabulary, k=rng.randint(3, 12))).capitalize()
        for _ in range(8)
    )
    return ". ".join(sentences).split()


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=7))


def _fill_template(rng: random.Random, template: str) -> str:
    text = re.sub(
        r"\(([^)]*)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    text = re.sub(
        "[#@]",
        lambda match: rng.choice(
            string.digits if match[0] == "#" else string.ascii_uppercase
        ),
        text,
    )
    text = re.sub(r"\{new\}", lambda _: _generate_random_word(rng).capitalize(), text)
    return (
        re.sub(r"\{(\w+)\}", lambda match: rng.choice(_WORDS_BY_CLASS[match[1]]), text)
        .replace("[", "(")
        .replace("]", ")")
    )


def _generate_repeat_mentions(rng: random.Random, phrase: str) -> list[str]:
    """Generate standalone mentions of one word of the phrase's entity, or of the last word of a negative phrase."""
    entity = _ENTITY_MARKUP_PATTERN.search(phrase)
    if entity is None:
        template, word = "{}", phrase.split()[-1].rstrip(".,")
    elif entity[1] == "name" or " " not in entity[2]:
        template, word = f"<{entity[1]}:{{}}>", rng.choice(
            [word for word in entity[2].split() if len(word) > 2]
        )
    else:
        return []
    variants = rng.choices([word, word.upper()], [9, 1], k=rng.choice([0, 0, 1, 2, 3]))
    return [
        template.format(variant) + rng.choice(["", "", ",", "."])
        for variant in variants
    ]


def _parse_entity_markup(markup: str) -> Example:
    spans, removed_chars = [], 0
    for entity in _ENTITY_MARKUP_PATTERN.finditer(markup):
        start = entity.start() - removed_chars
        spans.append(Span(entity[1], start, start + len(entity[2])))
        removed_chars += len(entity[0]) - len(entity[2])
    return _ENTITY_MARKUP_PATTERN.sub(r"\2", markup), spans
