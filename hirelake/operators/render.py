"""Message rendering: MarkdownV2 escaping, bullet lists and the posting message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import NS
from ..functions.text import clean_text, col, memo, strip

# The characters MarkdownV2 reserves; each gets a backslash before it.
RESERVED = "_*[]()~`>#+-=|{}.!"
_RESERVED_CLASS = "[" + "".join("\\" + ch for ch in RESERVED) + "]"

BULLET = "• "
LINK_TEXT = "Подробнее"
PARSE_MODE = "MarkdownV2"


def escape_markdown(c: str | Column) -> Column:
    """Backslash before every reserved character; NULL gives ''.  Backslashes pass unchanged."""
    return F.regexp_replace(F.coalesce(col(c), F.lit("")), f"({_RESERVED_CLASS})", r"\\$1")


def bullet_list(c: str | Column) -> Column:
    """Newline-separated items to escaped '• item' lines; NS when none remain.

    Items are stripped of white space and then of quote characters, and not
    stripped again; empty items and NS in any case are dropped.
    """
    c = col(c)
    items = F.transform(F.split(c, "\n"), lambda x: F.btrim(strip(x), F.lit("'\"")))
    kept = F.filter(items, lambda x: (x != F.lit("")) & (F.lower(x) != F.lit(NS.lower())))
    lines = F.array_join(F.transform(kept, lambda x: F.concat(F.lit(BULLET), escape_markdown(x))), "\n")
    missing = c.isNull() | (c == F.lit("")) | (F.lower(strip(c)) == F.lit(NS.lower()))
    return F.when(missing | (F.size(kept) == 0), F.lit(NS)).otherwise(lines)


def _field(c: str) -> Column:
    return escape_markdown(clean_text(c))


def salary_shown(salary_range: Column, salary: Column) -> Column:
    """The normalised range unless NULL or '', then the shown text, then NS."""
    rng = F.when(salary_range.isNotNull() & (salary_range != F.lit("")), salary_range)
    return F.coalesce(rng, salary, F.lit(NS))


def render_text(link_text: str = LINK_TEXT) -> Column:
    """The message text of one ready posting, every line ended by a newline."""
    return memo(("message", link_text), lambda: _render_text(link_text))


def _render_text(link_text: str) -> Column:
    date = F.coalesce(F.date_format("published_at", "dd.MM.yyyy"), F.lit(NS))
    lines = [
        F.concat(F.lit("🌐 Город: "), _field("location")),
        F.concat(F.lit("📅 Должность: **"), _field("title"), F.lit("**")),
        F.concat(F.lit("💼 Компания: "), _field("company")),
        F.concat(F.lit("💰 ЗП: "), escape_markdown(clean_text(salary_shown(F.col("salary_range"), F.col("salary"))))),
        F.lit(""),
        F.concat(F.lit("🎓 Опыт: "), _field("experience")),
        F.concat(F.lit("📂 Тип занятости: "), _field("employment_type")),
        F.concat(F.lit("📆 График: "), _field("schedule")),
        F.concat(F.lit("🕒 Рабочие часы: "), _field("working_hours")),
        F.concat(F.lit("🏠 Формат работы: "), _field("work_format")),
        F.concat(F.lit("📅 Дата публикации: "), escape_markdown(date)),
        F.lit(""),
        F.lit("🧾 Обязанности:"),
        bullet_list("summary_duties"),
        F.lit(""),
        F.lit("🎯 Требования:"),
        bullet_list("summary_requirements"),
        F.lit(""),
        F.lit("🏢 О компании:"),
        _field("summary_company"),
        F.lit(""),
        F.concat(F.lit("🔎 ["), escape_markdown(F.lit(link_text)), F.lit("]("), F.coalesce(F.col("url"), F.lit("")), F.lit(")")),
    ]
    return F.concat(F.concat_ws("\n", *lines), F.lit("\n"))


def render_messages(ready: DataFrame, link_text: str = LINK_TEXT) -> DataFrame:
    """One message per ready posting: fields, summaries and the link."""
    return ready.select("id", render_text(link_text).alias("text"))


def escape_fields(postings: DataFrame) -> DataFrame:
    return postings.select("id", escape_markdown("title").alias("title_md"), escape_markdown("company").alias("company_md"))


def bullet_lists(postings: DataFrame) -> DataFrame:
    return postings.select(
        "id", bullet_list("summary_duties").alias("duties_md"), bullet_list("summary_requirements").alias("requirements_md")
    )


def outbox_rows(ready: DataFrame, chat_id: str, link_text: str = LINK_TEXT) -> DataFrame:
    """Addressed messages for the outbox: id, chat, text and parse mode."""
    return ready.select(
        "id", F.lit(chat_id).alias("chat_id"), render_text(link_text).alias("text"), F.lit(PARSE_MODE).alias("parse_mode")
    )


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each states, in DuckDB SQL over the tables registered as views, what the job of
# the same name returns for the day 2026-02-27; the tests compare the two.

ESCAPE_MARKDOWN_SQL = r"""
SELECT id,
  regexp_replace(coalesce(title, ''), '([_*\[\]()~`>#+\-=|{}.!])', '\\\1', 'g') AS title_md,
  regexp_replace(coalesce(company, ''), '([_*\[\]()~`>#+\-=|{}.!])', '\\\1', 'g') AS company_md
FROM postings
"""
