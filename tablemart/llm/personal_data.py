"""Personal data in texts: patterns propose spans, checksums confirm them and
words before them adjust the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemart.llm.columns import let

CONTEXT_CHARS = 40  # characters before a span that are searched for context words
BLOCK_MATCHES = 256  # matches of a text that are confirmed together


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def luhn_valid(digits: Column) -> Column:
    """Luhn check of a string of digits: every second digit from the right is
    doubled, and the digit sum must be a multiple of ten."""
    each = _characters(F.reverse(digits))
    values = F.transform(
        each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5))
    )
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x) % 10 == 0


def mod97_valid(iban: Column) -> Column:
    """ISO 7064 check of an account number without spaces: the first four
    characters go to the end, letters count 10 to 35, and the rest by 97 is 1."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(_characters(moved), F.lit(0), add) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def cards_within(least: int, most: int) -> Callable[[Column], Column]:
    """Card numbers of ``least`` to ``most`` digits that are whole groups of a run
    of digit groups, as an array of begin and end in the run.

    The longest valid number at the first group that starts one is taken, then
    the search goes on behind it.  A run that is a card number of 16 to 19 digits
    as a whole has no others within.
    """

    def search(groups: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            sizes = F.sequence(F.lit(most), F.lit(1), F.lit(-1))
            numbers = F.transform(sizes, lambda n: F.array_join(F.slice(groups, place, n), " "))
            valid = F.filter(numbers, lambda c: F.length(_digits(c)).between(least, most) & luhn_valid(_digits(c)))
            size = F.when(state.at >= state.free, F.length(F.get(valid, F.lit(0))))
            after = (state.at + F.length(F.get(groups, place - 1)) + 1).alias("at")

            def taken(size: Column) -> Column:
                part = F.struct(state.at.alias("begin"), (state.at + size).alias("end"))
                return F.when(size.isNull(), F.struct(after, state.free.alias("free"), state.found.alias("found"))).otherwise(
                    F.struct(after, (state.at + size).alias("free"), F.concat(state.found, F.array(part)).alias("found"))
                )

            return let(size, taken)

        none = F.array().cast("array<struct<begin:int,end:int>>")
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), none.alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda state: state.found)

    return lambda run: F.when(~CARD.confirm(run), let(F.split(run, "[ -]"), search))


def _no_check(match: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans; texts without ``needs`` are not searched.
    ``confirm`` is the checksum or range test.  The score is ``score``, raised
    by 0.3 after one of the ``context`` words; spans below ``least`` are left
    out.  With ``parts``, the spans are those that it finds within a match.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    needs: str = "[0-9]"
    least: float = 0.5
    parts: Callable[[Column], Column] | None = None


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"

# The patterns never give characters back once taken (possessive quantifiers)
# and start only at the first character of a run, so that their time is linear
# in the text, whatever it holds.
EMAIL = Kind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _no_check,
    0.9,
    r"mail|contact|kontakt|correo|courriel",
    needs="@",
)
IP = Kind(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    0.6,
    r"\bip\b|address|host|server",
)
CARD = Kind(
    "card",
    r"[0-9](?:[ -]?[0-9]){15,}+",
    lambda m: F.length(_digits(m)).between(16, 19) & luhn_valid(_digits(m)),
    0.8,
    r"card|visa|mastercard|karte|carte|tarjeta",
)
PHONE = Kind(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda m: F.length(_digits(m)).between(8, 15),
    0.6,
    r"phone|\btel|call|mobile|fax",
    needs="[+]",
)
# Countries by the length of their account numbers, with those that use the form
# without being registered.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_COUNTRIES.items())
IBAN = Kind(
    "iban",
    rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
    lambda m: mod97_valid(F.replace(m, F.lit(" "), F.lit(""))),
    0.8,
    r"iban|account|konto|compte|cuenta",
)
_DIGIT_GROUPS = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+"
SHORT_CARD = Kind("short_card", _DIGIT_GROUPS, _no_check, 0.3, CARD.context, parts=cards_within(13, 15))
# A card number with other digits, such as its expiry date, right beside it.
CARD_AMONG_DIGITS = Kind("card_among_digits", _DIGIT_GROUPS, _no_check, 0.3, CARD.context, parts=cards_within(16, 19))
KINDS: tuple[Kind, ...] = (EMAIL, IP, CARD, PHONE, IBAN, SHORT_CARD, CARD_AMONG_DIGITS)


def _blocks(pairs: Column) -> Column:
    """Matches in groups of :data:`BLOCK_MATCHES`.  Adding a span copies those
    found before it, so a text with very many is handled a block at a time."""
    last = F.floor((F.size(pairs) - 1) / BLOCK_MATCHES).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(pairs, b * BLOCK_MATCHES + 1, BLOCK_MATCHES))


def _starts(blocks: Column) -> Column:
    """Position in the text at which each block begins."""
    lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + F.length(x.before) + F.length(x.match)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    ends = lambda s, n: F.struct((s.at + n).alias("at"), F.concat(s.starts, F.array(s.at)).alias("starts"))
    return F.aggregate(lengths, start, ends, lambda s: s.starts)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind with score, by position.

    The text is cut at the matches; the lengths of pieces and matches give the
    positions, and the piece before a match is its context.
    """
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def scored(matches: Column) -> Column:
        pieces = F.split(text, kind.pattern)
        pairs = F.zip_with(matches, pieces, lambda m, p: F.struct(m.alias("match"), p.alias("before")))
        pairs = F.filter(pairs, lambda x: x.match.isNotNull())

        def step(state: Column, x: Column) -> Column:
            begin = state.at + F.length(x.before)
            near = F.lower(F.right(x.before, F.lit(CONTEXT_CHARS))).rlike(kind.context)
            score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0))

            def span(first: Column, last: Column) -> Column:
                return F.struct(F.lit(kind.name).alias("kind"), first.alias("start"), last.alias("end"), score.alias("score"))

            good = F.coalesce(kind.confirm(x.match), F.lit(False)) & (score >= kind.least)
            if kind.parts:
                parts = F.coalesce(F.when(good, kind.parts(x.match)), F.array().cast("array<struct<begin:int,end:int>>"))
                found = F.concat(state.found, F.transform(parts, lambda p: span(begin + p.begin, begin + p.end)))
            else:
                found = F.when(good, F.concat(state.found, F.array(span(begin, begin + F.length(x.match))))).otherwise(state.found)
            return F.struct((begin + F.length(x.match)).alias("at"), found.alias("found"))

        def confirmed(block: Column, at: Column) -> Column:
            return F.aggregate(block, F.struct(at.alias("at"), empty.alias("found")), step, lambda state: state.found)

        return let(pairs, lambda p: let(_blocks(p), lambda b: F.flatten(F.zip_with(b, _starts(b), confirmed))))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.rlike(kind.needs), let(matches, lambda m: F.when(F.size(m) > 0, scored(m)).otherwise(empty))).otherwise(empty)


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per document: its id and ``spans``, an array of kind, start, end
    (code points, end exclusive) and score, by kind as listed, then position.

    A NULL or empty text has no spans; repeated rows and ids give a row each;
    other columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.concat(*[_spans(content, k) for k in kinds]).alias("spans"))
