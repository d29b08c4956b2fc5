"""Amount parsers on random text against plain-Python readings of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger.functions.amounts import lenient_amount, pt_amount

LIMIT = Decimal("10000000000")


def _money(text):
    # Surrounding blanks are tolerated, as a float reading of the text would.
    text = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        return None
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < LIMIT else None


def lenient(s):
    s = re.sub(r"\s+", " ", s.strip())
    if re.fullmatch(r"\d+ \d{1,2}", s):
        return _money(s.replace(" ", "."))
    s = s.replace(",", ".")
    if s.count(".") > 1:
        head, _, tail = s.rpartition(".")
        s = head.replace(".", "") + "." + tail
    return _money(s)


def portuguese(s):
    s = s.replace("€", "").replace("\xa0", "").replace(" ", "").replace(".", "").replace(",", ".").strip()
    return _money(s)


texts = st.lists(st.text(alphabet="0123456789.,- €\xa0\ta", max_size=12), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_agree_with_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", lenient_amount(F.col("v")).alias("l"), pt_amount(F.col("v")).alias("p")).collect()
    for r in got:
        assert r["l"] == lenient(r["v"]), r["v"]
        assert r["p"] == portuguese(r["v"]), r["v"]
