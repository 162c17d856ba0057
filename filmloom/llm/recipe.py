"""Production corpus configuration: URL rules, held-out fold, target mixture weights and tokenizer."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, crc32, lit, when

from filmloom.llm.mixing import Level
from filmloom.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

FOLDS, HELD_OUT_FOLD = 7, 2

# Sources by domain. Unlisted sources default to the general web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}
OTHER_DOMAIN = "web"
MIXTURE = (
    Level("domain", {"web": 0.5, "news": 0.25, "books": 0.25}),
    Level("lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.01),
    Level("source"),
)
MAX_EPOCHS = 2.0

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2


def source_to_domain(key: Column) -> Column:
    """Return whether a document is held out from language-model training. The fold depends only on the key."""
    return crc32(key.cast("string")) % FOLDS == HELD_OUT_FOLD


def domain_of(source: Column) -> Column:
    """Map a source to its domain."""
    domain_cases = (
        when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*domain_cases, lit(OTHER_DOMAIN))


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return files.join(folder, TOKENIZER_NAME)
