"""Persian number words for money amounts, as one Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from versync.functions.keys import col

# Persian words for 0-9 (0 is empty), 10-19, the tens 20-90 and the hundreds 100-900.
ONES = ["", "یک", "دو", "سه", "چهار", "پنج", "شش", "هفت", "هشت", "نه"]
TEENS = ["ده", "یازده", "دوازده", "سیزده", "چهارده", "پانزده", "شانزده", "هفده", "هجده", "نوزده"]
TENS = ["", "", "بیست", "سی", "چهل", "پنجاه", "شصت", "هفتاد", "هشتاد", "نود"]
HUNDREDS = ["", "صد", "دویست", "سیصد", "چهارصد", "پانصد", "ششصد", "هفتصد", "هشتصد", "نهصد"]
# Scale words from the largest group down: trillion, billion, million, thousand.
SCALES = [(10**12, "تریلیون"), (10**9, "میلیارد"), (10**6, "میلیون"), (10**3, "هزار")]
ZERO = "صفر"
MINUS = "منفی"
AND = " و "
# Amounts at or above this magnitude are not spelled.
LIMIT = 10**15


def _group_text(n: int) -> str:
    """Words for 0-999 by the rule of the lists above: hundreds, then tens or 10-19, then ones,
    non-empty pieces joined by ' و '."""
    rest = n % 100
    parts = [HUNDREDS[n // 100]]
    if 10 <= rest <= 19:
        parts.append(TEENS[rest - 10])
    else:
        parts += [TENS[rest // 10], ONES[rest % 10]]
    return AND.join(p for p in parts if p)


# Words of every three-digit group, generated from the word lists by the rule above.
GROUP_WORDS = [_group_text(n) for n in range(1000)]


def _group_table() -> Column:
    # One string literal split into an array; constant folding turns it into a single array
    # literal, which keeps the generated code small enough for whole-stage code generation.
    return F.split(F.lit("|".join(GROUP_WORDS)), r"\|")


def below_thousand(n: Column) -> Column:
    """Words for 0-999; NULL for 0."""
    word = F.element_at(_group_table(), (n + 1).cast("int"))
    return F.when(word != "", word)


def amount_words(amount: str | Column) -> Column:
    """Spells an integer amount in Persian.

    0 is 'صفر', a negative gets 'منفی ' before the words of its magnitude,
    NULL gives '' and magnitudes of 10^15 or more give NULL.
    """
    a = col(amount).cast("bigint")
    mag = F.when((a > -LIMIT) & (a < LIMIT), F.abs(a))
    parts = []
    for scale, name in SCALES:
        group = F.pmod(F.floor(mag / F.lit(scale)), F.lit(1000))
        parts.append(F.when(group > 0, F.concat_ws(" ", below_thousand(group), F.lit(name))))
    parts.append(below_thousand(F.pmod(mag, F.lit(1000))))
    positive = F.concat_ws(AND, *parts)
    return (
        F.when(a.isNull(), F.lit(""))
        .when(mag.isNull(), F.lit(None).cast("string"))
        .when(a == 0, F.lit(ZERO))
        .when(a < 0, F.concat_ws(" ", F.lit(MINUS), positive))
        .otherwise(positive)
    )
