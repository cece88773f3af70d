"""Render bulletin text as Markdown and HTML pages."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    transform,
)

from lanegauge.functions.wording import fill

# Static page text. The {} placeholders are filled in order.
_DEFAULT_TITLE = "Boletín de fletes"
_SUBTITLE_TEMPLATE = "Fletes por corredor, {} ({} meses de historia)"
_TABLE_HEADERS = [
    "Corredor",
    "Pesos por tonelada-km",
    "Cambio mensual",
    "Frente al mercado",
    "Viajes",
]
_METHODOLOGY_NOTE = (
    "Solo cuenta la carga seca de larga distancia, con valor declarado, en camiones pesados. "
    "El promedio es la mediana de los cambios de todos los corredores de la tabla."
)

_MARKDOWN_TEMPLATE = f"""\
# {{}}

*{{}}*

{{}}

| {" | ".join(_TABLE_HEADERS)} |
|:--{"|--:" * (len(_TABLE_HEADERS) - 1)}|
{{}}
{_METHODOLOGY_NOTE}
"""
_HTML_TEMPLATE = f"""\
<!doctype html>
<html lang="es">
<meta charset="utf-8">
<title>{_DEFAULT_TITLE}</title>
<h1>{{}}</h1>
<p><em>{{}}</em></p>
<p>{{}}</p>
<table>
<tr><th>{"</th><th>".join(_TABLE_HEADERS)}</th></tr>
{{}}</table>
<p>{_METHODOLOGY_NOTE}</p>
</html>
"""
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def render_markdown_page() -> Column:
    """Render a bulletin row as a Markdown page, omitting sentences that could not be generated."""
    return _render_page(_MARKDOWN_TEMPLATE, "| {} |\n", " | ", _escape_markdown)


def render_html_page() -> Column:
    """Render a bulletin row as an HTML page with the same content as the Markdown page."""
    return _render_page(
        _HTML_TEMPLATE, "<tr><td>{}</td></tr>\n", "</td><td>", _escape_html
    )


def _render_page(
    page_template: str,
    row_template: str,
    cell_separator: str,
    escape: Callable[[Column], Column],
) -> Column:
    def render_row(cells: Column) -> Column:
        return fill(
            row_template, array_join(transform(cells, escape), cell_separator, "")
        )

    subtitle = fill(
        _SUBTITLE_TEMPLATE, col("month"), col("months_available").cast("string")
    )
    sections = [coalesce("headline", lit(_DEFAULT_TITLE)), subtitle, col("summary")]
    escaped_sections = [coalesce(escape(section), lit("")) for section in sections]
    return fill(
        page_template, *escaped_sections, array_join(transform("table", render_row), "")
    )


def _escape_markdown(text: Column) -> Column:
    return regexp_replace(text, r"[\\`*_\[\]<>|&]", r"\\$0")


def _escape_html(text: Column) -> Column:
    def escape_char(escaped: Column, char: str) -> Column:
        return replace(escaped, lit(char), lit(_HTML_ENTITIES[char]))

    return reduce(escape_char, _HTML_ENTITIES, text)
