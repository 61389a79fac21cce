"""Detect and mask credentials in text.

Matches of three fixed patterns are always reported. Every non-placeholder value in a credential
context is also reported, and scored by the estimated number of guesses needed to crack it. The
score shows which leaked credentials are also weak. Each text is scanned independently.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer

from markbook.llm.arrays import bind, find_span_gaps, merge_spans, slice_text
from markbook.llm.documents import text_or_empty, unwrap_rows, wrap_rows
from markbook.llm.kernels.guess_cost import RankedDictionary, find_min_cost_segmentation

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
FIXED_PATTERNS = {
    "assign": (
        "(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
KINDS = (*FIXED_PATTERNS, "guessable", "strong")

_NAME = "pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[_-]?key"
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.]))"""
# Credential contexts: assignments, prose and CLI options, authorization headers, and URLs.
_CONTEXT = "(?i)" + "|".join(
    [
        rf"""(?:{_NAME})(?:_\w{{1,20}})?["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE}""",
        rf"(?:pass(?:word|phrase|code) (?:is|was):?|--(?:{_NAME})) +{_VALUE}",
        r"authorization: *(?:bearer|basic) +([\w.~+/=-]+)",
        r"://[^\s:/@]*:([^\s/@]+)@",
    ]
)
# Variable and template references, such as ${TOKEN}, <password> or {{ key }}.
_REFERENCE = re.compile(r"\$[A-Z_]+$|\$[{(]|%\(|\{\{|\{\w*\}$|<[\w -]*>?$|\[[A-Z_ ]+\]")
_MASKED_VALUE = re.compile(r"([xX*#._-])\1*")

# Placeholder words used instead of real credentials in examples and schemas.
_PLACEHOLDER = re.compile(
    "(?i)none|null|nil|true|false|required|optional|string|str|value|redacted|hidden|example"
    "|placeholder|todo|change_?me|your[_ -](?:[a-z]++[_ -])++here"
)

# Common passwords, most frequent first.
COMMON_PASSWORDS = """
    password 123456 qwerty admin secret changeme test default welcome letmein login master dragon
    monkey iloveyou sunshine princess football baseball shadow superman hello freedom whatever
    trustno1 summer winter spring autumn hunter root guest user pass
""".split()

# A value is strong if it takes 10 ** 10 guesses or more.
_STRONG_LOG_GUESSES = 10

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "log_guesses": pa.float64(),
        "segments": pa.list_(pa.string()),
    }
)


def load_vocabulary_words(path: str) -> list[str]:
    """Load whole words from a tokenizer file with end-of-word markers, most frequent first.

    Byte-pair encoding assigns token ids by frequency, so this gives a ranked dictionary that is
    independent of the text being scanned.
    """
    vocab = Tokenizer.from_file(path).get_vocab()
    matches = (
        re.fullmatch("([a-z]{3,})</w>", token) for token in sorted(vocab, key=vocab.get)
    )
    return [match[1] for match in matches if match]


def _is_placeholder(value: str) -> bool:
    is_dummy_value = _PLACEHOLDER.fullmatch(value) or _MASKED_VALUE.fullmatch(value)
    return bool(is_dummy_value or _REFERENCE.match(value))


def find_secrets_in_text(
    text: str, dictionary: RankedDictionary, whole_matches: bool = False
) -> list[tuple]:
    """Return the findings in one text, sorted by start offset and then in `KINDS` order."""

    def find_fixed_matches() -> Iterator[tuple]:
        for kind, (pattern, min_length) in FIXED_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    yield kind, *match.span(
                        0 if whole_matches else match.lastindex
                    ), None, None

    def find_context_matches() -> Iterator[tuple]:
        for match in re.finditer(_CONTEXT, text, re.ASCII):
            value = match[match.lastindex]
            if not _is_placeholder(value):
                log_guesses, segments = find_min_cost_segmentation(value, dictionary)
                kind = "strong" if log_guesses >= _STRONG_LOG_GUESSES else "guessable"
                yield kind, *match.span(match.lastindex), log_guesses, segments

    return sorted(
        [*find_fixed_matches(), *find_context_matches()], key=lambda finding: finding[1]
    )


def _scan_documents(
    docs: DataFrame, words: Sequence[str], whole_matches: bool = False
) -> DataFrame:
    ranks = {word: rank for rank, word in enumerate(words, start=1)}
    for rank, word in enumerate(COMMON_PASSWORDS, start=1):
        ranks[word] = min(rank, ranks.get(word, rank))
    dictionary = RankedDictionary(ranks)
    combined_pattern = "|".join(
        f"(?:{pattern})" for pattern in [_CONTEXT, *dict(FIXED_PATTERNS.values())]
    )

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def scan(texts: pa.Array) -> pa.Array:
        # Pre-filter the batch with one regex so only matching texts are converted to Python strings.
        findings = [[]] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, combined_pattern)
        ).to_pylist():
            findings[index] = find_secrets_in_text(
                texts[index].as_py(), dictionary, whole_matches
            )
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    # Explode a one-element array so the UDF runs once even if the caller filters on its findings.
    findings = scan(F.make_valid_utf8(text_or_empty()))
    return wrap_rows(docs, F.explode(F.array(findings)).alias("secrets"))


def find_secrets(
    docs: DataFrame, words: Sequence[str] = (), whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind`` and its ``start`` and ``end`` in code points.

    The kinds ``assign``, ``access`` and ``hex`` come from the fixed patterns. Context matches are
    ``guessable`` or ``strong`` and include ``log_guesses`` and the ``segments`` of their
    minimum-cost segmentation; only known placeholders are excluded. Findings of different kinds may
    overlap. ``words`` (most frequent first) extends the dictionary, which affects strength scores
    but never spans; see `load_vocabulary_words`. An ``assign`` span covers the assigned value, or
    the whole assignment starting at its keyword if ``whole_matches`` is set.

    Null or empty text has no findings. Each row is scanned independently and in full, without a
    shuffle. Other columns are preserved unless the output column has the same name.
    """
    return unwrap_rows(
        _scan_documents(docs, words, whole_matches), secrets=F.col("secrets")
    )


def mask_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Merge the spans reported by `find_secrets` and replace each one in ``text`` with ``mask``.

    If given, ``length_column`` is set to the new character count. Rows with no findings, including
    those with null text, are unchanged.
    """
    text = F.make_valid_utf8(F.col("row.text"))

    def mask_spans(spans: Column) -> Column:
        return F.array_join(
            slice_text(text, find_span_gaps(spans, F.length(text))), mask
        )

    masked_text = F.when(
        F.size("secrets") > 0, bind(merge_spans(F.col("secrets")), mask_spans)
    )
    updates = {"text": F.col("rewritten")}
    if length_column:
        updates[length_column] = F.length("rewritten")
    return unwrap_rows(
        _scan_documents(docs, words).withColumn("rewritten", masked_text),
        **{
            name: F.coalesce(value, F.col("row")[name])
            for name, value in updates.items()
        },
    )
