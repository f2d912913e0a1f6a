"""Normalise texts into templates, with typed placeholders for numbers, names and units."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.words import (
    DIGIT,
    LETTER,
    character_classes,
    hash_words,
    split_words,
    as_utf8_buffer,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed and money, and a few others.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knot knots
    cent cents dollar dollars euro euros yen rupee rupees peso pesos usd eur gbp
    percent degree degrees watt watts volt volts joule joules calorie calories
""".split()

# Words that often start an English sentence and should not be classified as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and answer are as at before but by calculate can compute did do does each every find for from given
    he her his how i if in is it its let no now of on or question she since so solve suppose that the their then there
    these they this to was we what when where which while who why with you
""".split()


class Template(NamedTuple):
    """The tokens of a batch of texts. Tokens for text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``values`` holds case-insensitive token hashes, and ``kinds`` holds token types (word, number, name or unit).
    """

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes with each number, name and unit replaced by the placeholder for its type."""
        placeholders = hash_words(pa.array(["<word>", "<number>", "<name>", "<unit>"]))
        return np.where(self.kinds == WORD, self.values, placeholders[self.kinds])

    def without_names(self) -> "Template":
        """Return a copy with names reclassified as plain words, making the template case-insensitive."""
        return self._replace(
            kinds=np.where(self.kinds == NAME, np.int8(WORD), self.kinds)
        )


def to_template(texts: pa.Array) -> Template:
    """Tokenise texts into letter runs and digit runs, and classify each. Punctuation and whitespace are dropped.

    Adjacent numbers, as in 1,250.75 or twenty-five, form one token. A name is a capitalised word in no other category.
    """
    encoded = as_utf8_buffer(texts)
    classes = character_classes(encoded.data)
    words = split_words(
        encoded,
        (classes == LETTER) | (classes == DIGIT),
        breaks=classes[1:] != classes[:-1],
    )
    lowercased = pc.utf8_lower(words.vocabulary)
    # Uppercasing turns ß into SS, which lowercasing does not reverse.
    values = hash_words(pc.replace_substring(lowercased, "ß", "ss"))

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(word_list)))

    is_number = np.asarray(pc.utf8_is_numeric(lowercased)) | is_in(NUMBER_WORDS)
    is_name = np.asarray(pc.utf8_is_title(words.vocabulary)) & ~is_in(SENTENCE_OPENERS)
    kinds = np.select(
        [is_number, is_in(UNIT_WORDS), is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.int8)
    return _merge_adjacent_numbers(
        Template(values[words.codes], kinds[words.codes], words.bounds)
    )


def _merge_adjacent_numbers(template: Template) -> Template:
    values, kinds, bounds = template
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[1:-1] = (kinds[1:] == NUMBER) & (kinds[:-1] == NUMBER)
    is_continuation[bounds] = False
    starts = np.flatnonzero(~is_continuation[:-1])
    return Template(
        np.add.reduceat(values, starts), kinds[starts], np.searchsorted(starts, bounds)
    )
