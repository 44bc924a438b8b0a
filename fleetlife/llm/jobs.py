"""Jobs that run the corpus operators on a data folder with ``documents``, ``pages`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from fleetlife.llm.corpus import select_id_and_text, resolve_tokenizer_path
from fleetlife.llm.jaccard import jaccard_components
from fleetlife.llm.katz import fit_katz
from fleetlife.llm.katz_scoring import score_texts
from fleetlife.llm.packing import pack_documents
from fleetlife.llm.quality import quality_report
from fleetlife.llm.secret_scan import PLAIN_DETECTORS, secret_spans
from fleetlife.llm.sentence_pieces import encode_texts
from fleetlife.llm.substrings import remove_duplicate_spans
from fleetlife.llm.url_rules import ListedRule, classify_urls, mine_rules
from fleetlife.llm.warc import build_page_index, read_archives, write_archives
from fleetlife.sources.tables import read_table
from fleetlife.sources.workspace import Workspace

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

LISTED_RULES = (
    ListedRule("allow", "com", "/"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)

# Hold out one seventh of the documents from language model training.
HELD_OUT = "crc32(string(doc_id)) % 7 = 2"


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the listed rules, falling back to rules mined from labelled pages.

    Pages are joined to labels by id and count as blocked if labelled low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS blocked"
    )
    return classify_urls(
        pages, LISTED_RULES, mine_rules(pages.join(labels, expr("page_id = doc_id")))
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the quality filters."""
    return quality_report(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the plain detector matches."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    spans = col("spans")
    kinds = [detector.kind for detector in PLAIN_DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans_col: Column) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select("doc_id", secret_spans("text").alias("spans")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC ``archives``, read them back for verification, and return a page index."""
    archive_dir = Workspace(spark, output).path("archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir, payloads=False))


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents into 4096-token sequences, returning each piece's placement and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    packing = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), output=output
    )
    pieces = packing.pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pieces.join(packing.placements, ["doc_id", "piece"])


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    return remove_duplicate_spans(
        select_id_and_text(read_table(spark, data_dir, "documents")), report=True
    )


def round_trip_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def score_with_language_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a trigram ``model`` on the training split (six sevenths of the documents) and score every document."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = fit_katz(
        docs.filter(f"NOT ({HELD_OUT})"), Workspace(spark, output).path("model")
    )
    return score_texts(model, docs).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.parameters.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )
