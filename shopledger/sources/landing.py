"""Importers for files as they land: bank statements, card-terminal exports, sales reports and workbooks.

Landed files are rows of a table (one row per file with its bytes, or one row
per page or sheet row). Everything a file needs - decoding, finding its header,
mapping columns by its own header names - is computed inside that file's row
with native array functions, so reading many files is an embarrassingly
parallel scan. The only shuffle is the one that orders a statement's lines for
sign inference, keyed by file.

Each importer returns typed rows plus a per-file result (``ok`` / ``error``);
a file reported as an error contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.amounts import lenient_amount, pt_amount, tab_amount
from shopledger.functions.dates import day_first_date, workbook_date
from shopledger.functions.text import (
    clean_terminal_id,
    decode_cp1252,
    normalize_label,
    repair_terminal_line,
    split_lines,
    strip_blanks,
)

REPORT_COLUMNS = ["path", "kind", "status", "message", "rows", "min_date", "max_date"]


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


# ------------------------------------------------------------ file listing


def scan_source_files(
    statement_files: DataFrame, terminal_files: DataFrame, report_pages: DataFrame, workbook_rows: DataFrame
) -> DataFrame:
    """Every landed path with its importer kind and whether the lenient and strict name rules take it.

    Lenient: bank and terminal files ending in ``.csv`` (any case); sales files
    named ``Vendas…`` (case-sensitive), not ``~$`` lock files, ending in ``.pdf``
    or ``.xlsx`` (any case). Strict: the upload patterns, whole name, any case.
    Content is not read, so empty files are listed too.
    """
    paths = (
        statement_files.select("path", F.lit("bank").alias("kind"))
        .unionByName(terminal_files.select("path", F.lit("tpa").alias("kind")))
        .unionByName(report_pages.select("path", F.lit("sales").alias("kind")))
        .unionByName(workbook_rows.select("path", F.lit("sales").alias("kind")))
        .distinct()
    )
    name = file_name(F.col("path"))
    lower = F.lower(name)
    csv = lower.endswith(".csv")
    sales_ok = name.startswith("Vendas") & ~name.startswith("~$") & (lower.endswith(".pdf") | lower.endswith(".xlsx"))
    selected = F.when(F.col("kind") == "sales", sales_ok).otherwise(csv)
    strict = (
        F.when(F.col("kind") == "bank", name.rlike(r"(?i)^CGD_Conta_Extracto.*\.csv$"))
        .when(F.col("kind") == "tpa", name.rlike(r"(?i)^TPA_Consulta_Movimento.*\.csv$"))
        .otherwise(name.rlike(r"(?i)^Vendas.*\.pdf$"))
    )
    return paths.select("path", name.alias("file"), "kind", selected.alias("selected"), strict.alias("strict"))


def _field(fields: Column, pos: Column) -> Column:
    """1-based field by header position; null when the header lacks it or the line is short."""
    return F.when(pos > 0, F.get(fields, pos - 1))


def _header_pos(names: Column, test) -> Column:
    """1-based position of the first header name passing ``test`` (0 if none)."""
    return F.coalesce(F.array_position(F.transform(names, test), True), F.lit(0))


def _below_header(files: DataFrame, columns: list[str]) -> DataFrame:
    """One row per line below a file's table header; a failed file, or one without such lines, keeps one row without ``line``.

    (A filter on the lines would be pushed below the per-file projections and repeat the header search.)
    """
    after = F.slice("lines", F.col("header_no") + 1, F.greatest(F.size("lines") - F.col("header_no"), F.lit(0)))
    lines = files.select(
        "file_id",
        "path",
        "account_id",
        "received_at",
        "fail",
        "header_no",
        F.size("names").alias("n_names"),
        *columns,
        F.posexplode_outer(F.when(F.col("fail").isNull(), after)).alias("pos", "line"),
    )
    return lines.withColumn("line_no", (F.col("header_no") + F.col("pos") + 1).cast("int"))


def _rejection(fields: Column, date: str, amount: str) -> Column:
    """Why a parsed line gives no row: the first of ``blank``, ``fields``, ``date`` and ``amount`` that applies, else null."""
    return (
        F.when(F.col("line").isNull() | ~F.col("line").rlike(r"(?U)\S"), "blank")
        .when(F.size(fields) > F.col("n_names"), "fields")
        .when(F.col(date).isNull(), "date")
        .when(F.col(amount).isNull(), "amount")
    )


def _file_report(parsed: DataFrame, kind: str, date_col: str, *keep: str) -> DataFrame:
    """One result row per parsed file: its failure, else ok with row count and date range, plus ``keep`` columns."""
    kept = F.col("reason").isNull()
    files = parsed.groupBy("file_id", "path", "fail").agg(
        F.count_if(kept).alias("n"), F.min(F.when(kept, F.col(date_col))).alias("lo"), F.max(F.when(kept, F.col(date_col))).alias("hi")
    )
    ok = F.col("n") > 0
    no_rows = "No valid transactions" if kind == "bank" else "No valid TPA rows found after parsing"
    return files.select(
        *keep,
        "path",
        F.lit(kind).alias("kind"),
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, F.concat(F.col("n").cast("string"), F.lit(" rows imported"))).otherwise(F.coalesce("fail", F.lit(no_rows))).alias("message"),
        F.col("n").cast("bigint").alias("rows"),
        F.col("lo").alias("min_date"),
        F.col("hi").alias("max_date"),
    )


# --------------------------------------------------------- bank statements


def _is_bank_header(line: Column) -> Column:
    """Statement header: its label form has ``data``, ``montante`` and ``descricao`` or ``mov``."""
    n = normalize_label(line)
    return n.contains("data") & n.contains("montante") & (n.contains("descricao") | n.contains("mov"))


def _is_terminal_header(line: Column) -> Column:
    """Terminal export header: its label form has ``data``, ``montante`` and ``tpa``."""
    n = normalize_label(line)
    return n.contains("data") & n.contains("montante") & n.contains("tpa")


def decode_legacy_lines(files: DataFrame) -> DataFrame:
    """Landed files as ``(path, line_no, line)``: cp1252 decoded, NUL bytes dropped, split at any line break or form feed."""
    return files.select("path", F.posexplode(split_lines(decode_cp1252(F.col("content")))).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def header_line_no(lines: Column, kind: str) -> Column:
    """1-based number of a file's table header among its decoded lines (0 when there is none)."""
    test = _is_bank_header if kind == "bank" else _is_terminal_header
    return F.coalesce(F.array_position(F.transform(lines, test), True), F.lit(0))


def infer_amount_sign(rows: DataFrame, file_key: str = "path") -> DataFrame:
    """Negate an unsigned amount when the balance fell by exactly that amount since the previous line.

    Lines are taken in file order (``file_key``, ``line_no``); the first line, a
    line without balance and the line after it are left as they are. Needs
    ``line_no, amount, balance``; the previous line is read with ``lag``,
    one shuffle keyed by file.
    """
    prev = F.lag("balance").over(Window.partitionBy(file_key).orderBy("line_no"))
    flipped = (F.col("amount") > 0) & ((F.col("balance") - prev) == -F.col("amount"))
    return rows.withColumn("amount", F.when(flipped, -F.col("amount")).otherwise(F.col("amount")).cast("decimal(12,2)"))


def derive_transaction_type(rows: DataFrame) -> DataFrame:
    """``debit`` when the amount is negative, otherwise ``credit`` (zero counts as a credit)."""
    return rows.withColumn("transaction_type", F.when(F.col("amount") < 0, "debit").otherwise("credit"))


def _bank_prepared(statement_files: DataFrame) -> DataFrame:
    files = statement_files.filter(F.lower(file_name(F.col("path"))).endswith(".csv"))
    lines = split_lines(decode_cp1252(F.col("content")))
    return files.select(
        "file_id", "path", "account_id", "received_at", lines.alias("lines")
    ).withColumn("header_no", header_line_no(F.col("lines"), "bank"))


def parse_bank_lines(statement_files: DataFrame) -> DataFrame:
    """Every line below the header of each selected statement, parsed, with the ``reason`` it gives no row (null if it does).

    Imported rows, per-file results and rejected lines all come from this one parse.
    """
    prepared = _bank_prepared(statement_files)
    names = F.transform(
        F.split(F.get(F.col("lines"), F.col("header_no") - 1), ";"),
        lambda h: F.regexp_replace(F.lower(F.trim(h)), r"\.", ""),
    )
    files = (
        prepared.withColumn("names", F.when(F.col("header_no") > 0, names))
        .withColumn("p_mov", _header_pos(F.col("names"), lambda n: n == "data mov"))
        .withColumn("p_val", _header_pos(F.col("names"), lambda n: n == "data-valor"))
        .withColumn("p_desc", _header_pos(F.col("names"), lambda n: n == "descrição"))
        .withColumn("p_amt", _header_pos(F.col("names"), lambda n: n == "montante"))
        .withColumn("p_bal", _header_pos(F.col("names"), lambda n: n.startswith("saldo")))
    )
    files = files.withColumn(
        "fail",
        F.when(F.col("header_no") == 0, "No transaction table found")
        .when((F.col("p_mov") == 0) | (F.col("p_amt") == 0), "Missing required columns (movement_date, amount)")
        .when((F.col("p_val") == 0) | (F.col("p_desc") == 0), "Missing required columns"),
    )
    # Lines are shuffled by file once, here: parsing then runs spread over the
    # cluster, and the sign window finds its partitioning in place.
    body = _below_header(files, ["p_mov", "p_val", "p_desc", "p_amt", "p_bal"]).repartition("file_id")
    fields = F.split(F.col("line"), ";")
    return body.select(
        "file_id",
        "path",
        "account_id",
        "received_at",
        "fail",
        "line_no",
        "line",
        "n_names",
        day_first_date(_field(fields, F.col("p_mov"))).alias("movement_date"),
        day_first_date(_field(fields, F.col("p_val"))).alias("transaction_date"),
        F.substring(F.coalesce(_field(fields, F.col("p_desc")), F.lit("")), 1, 500).alias("description"),
        lenient_amount(_field(fields, F.col("p_amt"))).alias("amount"),
        lenient_amount(_field(fields, F.col("p_bal"))).alias("balance"),
    ).withColumn("reason", _rejection(fields, "movement_date", "amount"))


def bank_rows(parsed: DataFrame, *keep: str) -> DataFrame:
    """Signed rows of parsed statement lines; signs are inferred from the balance column in file order. ``keep`` may name ``balance``."""
    return derive_transaction_type(infer_amount_sign(parsed.filter(F.col("reason").isNull()), "file_id")).select(
        "file_id",
        "received_at",
        "path",
        "line_no",
        "account_id",
        "movement_date",
        "transaction_date",
        "description",
        "amount",
        "transaction_type",
        *keep,
    )


def bank_report(parsed: DataFrame, *keep: str) -> DataFrame:
    """The import result of each parsed statement; ``keep`` may name ``file_id``."""
    return _file_report(parsed, "bank", "movement_date", *keep)


def bank_statement_rows(statement_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and per-file results of bank statements. A caller that uses both should store the parsed lines in between."""
    parsed = parse_bank_lines(statement_files)
    return bank_rows(parsed), bank_report(parsed)


# ------------------------------------------------------ terminal exports


def parse_terminal_lines(terminal_files: DataFrame) -> DataFrame:
    """Every line below the header of each header-based terminal export, parsed, with the ``reason`` it gives no row."""
    files = terminal_files.filter(
        F.col("path").contains("/landing/tpa/") & F.lower(file_name(F.col("path"))).endswith(".csv")
    )
    lines = split_lines(decode_cp1252(F.col("content")))
    files = files.select("file_id", "path", "account_id", "received_at", lines.alias("lines")).withColumn(
        "header_no", header_line_no(F.col("lines"), "tpa")
    )
    names = F.transform(
        F.split(repair_terminal_line(F.get(F.col("lines"), F.col("header_no") - 1)), ";"), lambda h: normalize_label(h)
    )
    files = (
        files.withColumn("names", F.when(F.col("header_no") > 0, names))
        .withColumn("p_tpa", _header_pos(F.col("names"), lambda n: n.contains("tpa")))
        .withColumn("p_data", _header_pos(F.col("names"), lambda n: n == "data"))
        .withColumn("p_amt", _header_pos(F.col("names"), lambda n: n == "montante"))
        .withColumn("p_dc", _header_pos(F.col("names"), lambda n: n == "dc"))
        .withColumn("p_tsc", _header_pos(F.col("names"), lambda n: n == "tsc"))
        .withColumn("p_net", _header_pos(F.col("names"), lambda n: n == "montliquido"))
    )
    files = files.withColumn(
        "fail",
        F.when(F.col("header_no") == 0, "TPA table header not found").when(F.col("p_tpa") == 0, "TPA column not found"),
    )
    body = _below_header(files, ["p_tpa", "p_data", "p_amt", "p_dc", "p_tsc", "p_net"])
    fields = F.split(repair_terminal_line(F.col("line")), ";")

    def zero_if_bad(pos: Column) -> Column:
        return F.when(pos > 0, F.coalesce(lenient_amount(_field(fields, pos)), F.lit(0).cast("decimal(12,2)")))

    return body.select(
        "file_id",
        "received_at",
        "path",
        "fail",
        "line_no",
        "line",
        "n_names",
        "account_id",
        day_first_date(_field(fields, F.col("p_data"))).alias("data"),
        clean_terminal_id(_field(fields, F.col("p_tpa"))).alias("tpa_number"),
        lenient_amount(_field(fields, F.col("p_amt"))).alias("montante"),
        F.upper(F.trim(_field(fields, F.col("p_dc")))).alias("dc"),
        zero_if_bad(F.col("p_tsc")).alias("tsc"),
        zero_if_bad(F.col("p_net")).alias("montante_liquido"),
    ).withColumn("reason", _rejection(fields, "data", "montante"))


def terminal_rows(parsed: DataFrame) -> DataFrame:
    """Terminal rows of parsed export lines."""
    return parsed.filter(F.col("reason").isNull()).drop("fail", "line", "n_names", "reason")


def terminal_report(parsed: DataFrame, *keep: str) -> DataFrame:
    """The import result of each parsed terminal export; ``keep`` may name ``file_id``."""
    return _file_report(parsed, "tpa", "data", *keep)


def terminal_export_rows(terminal_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and per-file results of header-based terminal exports. A caller that uses both should store the parsed lines in between."""
    parsed = parse_terminal_lines(terminal_files)
    return terminal_rows(parsed), terminal_report(parsed)


def terminal_positional_rows(terminal_files: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Parse the positional terminal dialect (UTF-8, tab decimals); a file with any bad line is an error.

    Lines starting with two digits are data lines, read by field position:
    0 date, 1 terminal, 4 gross, 5 sign flag, 6 fee, 7 net. The report also has the ``keep`` columns (``file_id``).
    """
    files = terminal_files.filter(F.col("path").contains("/landing/tpa_positional/"))
    text = F.try_validate_utf8(F.col("content").cast("string"))
    lines = F.split(text, "\r\n|[\n\r]")
    body = files.select(
        "file_id", "path", "account_id", "received_at", F.posexplode(lines).alias("pos", "line")
    ).filter(F.col("line").rlike("^[0-9]{2}"))
    f = F.split(F.col("line"), ";")
    parsed = body.select(
        "file_id",
        "received_at",
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "account_id",
        (F.size(f) >= 8).alias("wide"),
        day_first_date(F.get(f, 0)).alias("data"),
        clean_terminal_id(F.get(f, 1), empty_as_null=False).alias("tpa_number"),
        tab_amount(F.get(f, 4)).alias("montante"),
        F.trim(F.get(f, 5)).alias("dc"),
        tab_amount(F.get(f, 6)).alias("tsc"),
        tab_amount(F.get(f, 7)).alias("montante_liquido"),
    )
    bad = (
        F.when(~F.col("wide"), "fewer than eight fields")
        .when(F.col("data").isNull(), "invalid date")
        .when(F.col("montante").isNull() | F.col("tsc").isNull() | F.col("montante_liquido").isNull(), "invalid amount")
    )
    checked = parsed.withColumn("bad", bad)
    per_file = checked.groupBy("file_id").agg(
        F.min(F.when(F.col("bad").isNotNull(), F.struct("line_no", "bad"))).alias("first_bad"),
        F.count(F.lit(1)).alias("n"),
        F.min("data").alias("lo"),
        F.max("data").alias("hi"),
    )
    good_files = per_file.filter(F.col("first_bad").isNull()).select("file_id")
    rows = checked.join(good_files, "file_id", "left_semi").drop("wide", "bad")
    malformed = F.struct(F.lit(1).alias("line_no"), F.lit("the file is not valid UTF-8").alias("bad"))
    checked_files = (
        files.select("file_id", "path", (F.col("content").isNotNull() & text.isNull()).alias("malformed"))
        .join(per_file, "file_id", "left")
        .withColumn("first_bad", F.when(F.col("malformed"), malformed).otherwise(F.col("first_bad")))
    )
    report = checked_files.select(
        *keep,
        "path",
        F.lit("tpa").alias("kind"),
        F.when(F.col("first_bad").isNull(), "ok").otherwise("error").alias("status"),
        F.when(F.col("first_bad").isNull(), F.concat(F.coalesce(F.col("n"), F.lit(0)).cast("string"), F.lit(" rows imported")))
        .otherwise(F.concat(F.lit("Line "), F.col("first_bad.line_no").cast("string"), F.lit(": "), F.col("first_bad.bad")))
        .alias("message"),
        F.when(F.col("first_bad").isNull(), F.coalesce(F.col("n"), F.lit(0))).otherwise(0).cast("bigint").alias("rows"),
        F.when(F.col("first_bad").isNull(), F.col("lo")).alias("min_date"),
        F.when(F.col("first_bad").isNull(), F.col("hi")).alias("max_date"),
    )
    return rows, report


# ------------------------------------------------------------------ sales


def _sales_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    stats = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    j = files.join(stats, "path", "left")
    ok = F.coalesce(F.col("n"), F.lit(0)) > 0
    return j.select(
        "path",
        F.lit("sales").alias("kind"),
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, F.concat(F.col("n").cast("string"), F.lit(" rows imported"))).otherwise("No valid sales rows").alias("message"),
        F.when(ok, F.col("n")).otherwise(0).cast("bigint").alias("rows"),
        F.when(ok, F.col("lo")).alias("min_date"),
        F.when(ok, F.col("hi")).alias("max_date"),
    )


def _sales_name_ok(path: Column, ext: str) -> Column:
    name = file_name(path)
    return name.startswith("Vendas") & ~name.startswith("~$") & F.lower(name).endswith(ext)


# A sale line of a report: number, dd-MM-yyyy date, method, amount followed by the euro sign.
SALE_LINE = r"(?U)^\d+\s+(\d{2}-\d{2}-\d{4})\s+(.+?)\s+([\d\s.,]+)€"


def sales_report_rows(report_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Till totals from the page text of sales reports, in page and line order, and a per-file report."""
    pages = report_pages.filter(_sales_name_ok(F.col("path"), ".pdf"))
    text = pages.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    lines = text.select(
        "page_id", "path", "page_no", "shop_id", "account_id", "received_at", F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    def m(i: int) -> Column:
        return F.regexp_extract(F.col("line"), SALE_LINE, i)

    parsed = lines.filter(F.col("line").rlike(SALE_LINE)).select(
        "path",
        "page_no",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "shop_id",
        "account_id",
        "received_at",
        day_first_date(m(1)).alias("sale_date"),
        strip_blanks(m(2)).alias("payment_method"),
        pt_amount(m(3)).alias("amount"),
    )
    rows = parsed.filter(F.col("sale_date").isNotNull() & F.col("amount").isNotNull())
    return rows, _sales_report(pages.select("path").distinct(), rows)


def parse_workbook_rows(workbook_rows: DataFrame) -> DataFrame:
    """Every first-sheet row below the header of each selected sales workbook, parsed, with the ``reason`` it gives no total.

    A numeric amount cell is taken as the number itself (rounded to cents);
    only text cells go through the Portuguese amount rule.
    """
    books = workbook_rows.filter(_sales_name_ok(F.col("path"), ".xlsx"))
    number = F.round(F.col("amount_number").cast("decimal(38,10)"), 2).try_cast("decimal(12,2)")
    texts = F.concat_ws("", "cell_a", "date_text", "method", "amount_text")
    empty = F.col("date_value").isNull() & F.col("amount_number").isNull() & ~texts.rlike(r"(?U)\S")
    parsed = books.filter((F.col("sheet_no") == 1) & (F.col("row_no") > 1)).select(
        "row_id",
        "path",
        "row_no",
        "shop_id",
        "account_id",
        "received_at",
        F.coalesce(F.col("date_value"), workbook_date(F.col("date_text"))).alias("sale_date"),
        strip_blanks(F.col("method")).alias("payment_method"),
        F.when(F.col("amount_number").isNotNull(), number).otherwise(pt_amount(F.col("amount_text"))).alias("amount"),
        empty.alias("empty"),
    )
    return parsed.withColumn(
        "reason",
        F.when(F.col("empty"), "blank")
        .when(F.col("sale_date").isNull(), "date")
        .when(F.coalesce("payment_method", F.lit("")) == "", "method")
        .when(F.col("amount").isNull(), "amount"),
    )


def sales_workbook_rows(workbook_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Till totals from the first sheet of each sales workbook, and a per-file report."""
    rows = parse_workbook_rows(workbook_rows).filter(F.col("reason").isNull()).drop("row_id", "empty", "reason")
    books = workbook_rows.filter(_sales_name_ok(F.col("path"), ".xlsx"))
    return rows, _sales_report(books.select("path").distinct(), rows)


# --------------------------------------------------------- rejected lines


def rejected_lines(bank: DataFrame, terminal: DataFrame, workbook: DataFrame) -> DataFrame:
    """Every filled line of the three parses that gives no row, with the reason and its text, so that it can be mended.

    Imported and rejected lines together are all filled lines below the headers.
    """
    dropped = F.col("reason") != "blank"

    def listed(parsed: DataFrame, kind: str, source: str, line_no: str, content: Column) -> DataFrame:
        return parsed.filter(dropped).select(
            F.lit(kind).alias("kind"),
            F.col(source).alias("source_id"),
            "path",
            F.col(line_no).alias("line_no"),
            "account_id",
            "reason",
            content.alias("content"),
        )

    return (
        listed(bank, "bank", "file_id", "line_no", F.col("line"))
        .unionByName(listed(terminal, "tpa", "file_id", "line_no", F.col("line")))
        .unionByName(listed(workbook, "workbook", "row_id", "row_no", F.lit(None).cast("string")))
    )
