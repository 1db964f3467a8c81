"""Named CSV formats available to feeds."""

from dataclasses import dataclass
from itertools import product

# Delimiters, keyed by the label used in format names.
_DELIMITERS = {"COMMA": ",", "PIPE": "|", "SEMI_COLON": ";"}


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a feed's files. Records end with a line feed; an empty field is null."""

    delimiter: str
    quoted: bool
    gzip: bool
    skip_header: bool


def _build_formats() -> dict[str, CsvFormat]:
    formats = {}
    for label, quoted, gzip, skip_header in product(_DELIMITERS, *[(False, True)] * 3):
        if gzip and label != "COMMA":
            continue
        quotes = "WITH" if quoted else "WO"
        compression = "_GZIP" if gzip else ""
        name = f"S3_CSV_{label}_{quotes}_DOUBLE_QUOTES{compression}_SKIP_HEADER_{int(skip_header)}"
        formats[name] = CsvFormat(_DELIMITERS[label], quoted, gzip, skip_header)
    return formats


FORMATS = _build_formats()


def find_format_by_name(name: str | None) -> CsvFormat | None:
    """Look up one of the 16 formats by name, ignoring case. Return None if the name is unknown."""
    return FORMATS.get((name or "").upper())
