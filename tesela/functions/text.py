"""Column builders for text: accent folding, the four tokenizers, file names.

Every function returns a ``Column`` made only of built-in Spark expressions, so
tokenization runs inside whole-stage code generation with no Python worker.

The four tokenizers answer differently on the same text, on purpose:

* ``spanish`` (T1): lower-case, fold ``áéíóúü``, then keep only the *whole*
  words (maximal runs of Unicode letters, digits and ``_``) that consist of
  ``a-z`` and ``ñ``. ``abc123``, ``garçon`` and ``foo_bar`` are dropped whole.
* ``alnum`` (T2): lower-case, then maximal runs of ``a-z`` and ``0-9``.
* ``letters`` (T3): maximal runs of ``A-Z``, ``a-z``, ``ñ``, ``Ñ`` in the
  original text, each lower-cased afterwards.
* ``lower_letters`` (T4): lower-case, then maximal runs of ``a-z`` and ``ñ``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accented vowels folded by the Spanish tokenizer and what they become.
FOLD_FROM = "áéíóúü"
FOLD_TO = "aeiouu"

# A Spanish word: a run of a-z and ñ that is not part of a longer run of
# Unicode letters, digits or underscores. Combining marks are not letters, so
# they end a run.
SPANISH_WORD = r"(?<![\p{L}\p{N}_])[a-zñ]+(?![\p{L}\p{N}_])"
ALNUM_RUN = r"[a-z0-9]+"
LETTER_RUN = r"[a-zA-ZñÑ]+"
LOWER_LETTER_RUN = r"[a-zñ]+"

TOKENIZERS = ("spanish", "alnum", "letters", "lower_letters")

# Document name given to lines whose source file is unknown ("unknown document").
UNKNOWN_DOC = "documento_desconocido"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Replace á é í ó ú ü by a e i o u u; ñ and other letters stay."""
    return F.translate(_col(c), FOLD_FROM, FOLD_TO)


def tokenize_spanish(c: Column | str) -> Column:
    """Accent-folded Spanish words of a line, in order, duplicates kept."""
    return F.regexp_extract_all(fold_accents(F.lower(_col(c))), F.lit(SPANISH_WORD), 0)


def tokenize_alnum(c: Column | str) -> Column:
    """Lower-case ASCII letter-and-digit runs of a line."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(ALNUM_RUN), 0)


def tokenize_letters(c: Column | str) -> Column:
    """Runs of ASCII letters and ñ/Ñ in the original line, then lower-cased."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(LETTER_RUN), 0), F.lower)


def tokenize_lower_letters(c: Column | str) -> Column:
    """Runs of a-z and ñ in the lower-cased line."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(LOWER_LETTER_RUN), 0)


def tokenize(c: Column | str, tokenizer: str = "spanish") -> Column:
    """Array of words of ``c`` under the named tokenizer; never NULL."""
    builders = {
        "spanish": tokenize_spanish,
        "alnum": tokenize_alnum,
        "letters": tokenize_letters,
        "lower_letters": tokenize_lower_letters,
    }
    if tokenizer not in builders:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; choose one of {TOKENIZERS}")
    words = builders[tokenizer](c)
    return F.coalesce(words, F.array().cast("array<string>"))


def base_name(path: Column | str, default: str | None = None) -> Column:
    """Text after the last ``/`` of a path; ``default`` when the path is NULL."""
    name = F.substring_index(_col(path), "/", -1)
    return name if default is None else F.coalesce(name, F.lit(default))


def decode_file_name(encoded: Column | str) -> Column:
    """Decode a URL-encoded file name as Spark reports it in ``_metadata``.

    Spark leaves ``+`` unencoded while ``url_decode`` would turn it into a
    space, so ``+`` is protected first.
    """
    return F.url_decode(F.replace(_col(encoded), F.lit("+"), F.lit("%2B")))


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return, the rest of a CRLF line ending."""
    return F.regexp_replace(_col(line), r"\r$", "")


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and newlines."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty or whitespace-only line."""
    return F.regexp_like(_col(c), F.lit(r"^\s*$"))


def path_segment(path: Column | str, index: int) -> Column:
    """Zero-based segment of ``path`` split on ``/``; NULL when absent.

    ``/datos/recetas/lote_01/a.txt`` has segments '', datos, recetas, ...
    """
    return F.get(F.split(_col(path), "/"), index)


def python_repr_quoted(c: Column | str) -> Column:
    """Quote a string the way Python's ``repr`` shows it inside a list."""
    s = _col(c)
    escaped = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(F.contains(s, F.lit("'")) & ~F.contains(s, F.lit('"')), double).otherwise(single)


def plain_quoted(c: Column | str) -> Column:
    """A string between single quotes, with nothing in it escaped."""
    return F.concat(F.lit("'"), _col(c), F.lit("'"))


def posting_line(word: Column | str, docs: Column | str, quote: Callable[[Column], Column] = python_repr_quoted) -> Column:
    """Format ``word: ['a.txt', 'b.txt']`` for one inverted-index entry."""
    quoted = F.transform(_col(docs), lambda doc: quote(doc))
    return F.concat(_col(word), F.lit(": ["), F.array_join(quoted, ", "), F.lit("]"))
