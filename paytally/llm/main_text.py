"""Extract the main text of web pages by labelling their leaf blocks with a conditional random field (CRF).

The CRF is trained on a bounded sample of labelled pages, given as a table of `html` and `main_text`. It is then
broadcast, so extraction is a single pass with no shuffle.
"""

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.block_features import (
    ARTICLE_REGIONS,
    STEP_KINDS,
    compute_ancestor_contexts,
    extract_block_features,
)
from paytally.llm.crf import FeatureChain, RandomField
from paytally.llm.documents import valid_utf8_text
from paytally.llm.html_blocks import parse_page
from paytally.llm.starter_pages import starter_page
from paytally.llm.tasks import Columns, map_batches
from paytally.storage import materialize

NUM_SYNTHETIC_PAGES = 600
NUM_PSEUDO_LABELLED_PAGES = 200
# Together these limit the training data collected to the driver.
MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_BLOCKS_PER_PAGE = 500


def bootstrap_labels(
    pages: DataFrame,
    sample_size: int = NUM_PSEUDO_LABELLED_PAGES,
    starters: int = NUM_SYNTHETIC_PAGES,
) -> DataFrame:
    """Build training data for an unlabelled crawl: `starters` synthetic pages in common layouts, plus crawled pages.

    Of `sample_size` pages sampled from the crawl, those whose markup clearly identifies the article are
    pseudo-labelled. They let the CRF learn the crawl's own layouts and class names.
    """

    def pseudo_label(batch: pa.RecordBatch) -> Columns:
        return batch["html"], [
            _extract_article_element_text(html) for html in batch["html"].to_pylist()
        ]

    def generate_pages(batch: pa.RecordBatch) -> Columns:
        return zip(*map(starter_page, batch["id"].to_pylist()))

    schema = "html string, main_text string"
    pseudo_labelled = map_batches(
        _sample_by_hash(pages.select(valid_utf8_text("html")), sample_size),
        pseudo_label,
        schema,
    ).dropna()
    return materialize(
        pseudo_labelled.union(
            map_batches(pages.sparkSession.range(starters), generate_pages, schema)
        )
    )


def train_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> RandomField:
    """Fit the CRF to up to `max_pages` distinct pages, sampled by hash. `main_text` has one line per main block.

    Rows with a null and pages with more than `MAX_TRAINING_BLOCKS_PER_PAGE` blocks are skipped. A model fitted to no
    examples extracts no text.
    """
    valid_df = labelled_df.dropna(subset=["html", "main_text"]).select(
        valid_utf8_text("html"), valid_utf8_text("main_text")
    )
    schema = "features array<array<string>>, steps array<int>, labels array<int>"
    examples = sorted(
        map(
            tuple,
            map_batches(
                _sample_by_hash(valid_df, max_pages), _build_training_chains, schema
            )
            .dropna()
            .collect(),
        )
    )
    chains = [FeatureChain(features, steps) for features, steps, _ in examples]
    return RandomField.fit(chains, [labels for *_, labels in examples], len(STEP_KINDS))


def extract_main_text(pages: DataFrame, extractor: RandomField) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`: the blocks the CRF selects, in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. There is no limit on page length or
    nesting depth. Returns one row per input row, including duplicate rows and null ids or URLs. A null or empty page
    gives an empty string. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_extractor = pages.sparkSession.sparkContext.broadcast(extractor)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html, broadcast_extractor.value)
            for html in batch["html"].to_pylist()
        ]
        return batch["page_id"], batch["url"], texts

    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        valid_utf8_text("html"),
    )
    return map_batches(rows, extract_batch, "page_id long, url string, text string")


def extract_page_text(html: str, extractor: RandomField) -> str:
    """Extract the main text of one page."""
    page = parse_page(html)
    labels = extractor.decode(extract_block_features(page))
    return "\n".join(block.text for block, label in zip(page.blocks, labels) if label)


def _sample_by_hash(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct rows by hash. A pre-filter limits the shuffle to about twice that many."""
    row_hash = F.xxhash64(*pages.columns)
    return (
        pages.filter(F.pmod(row_hash, pages.count() + 1) < 2 * sample_size)
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
    )


def _extract_article_element_text(html: str) -> str | None:
    """Return the main text if the page has exactly one `article` element and it contains an `h1`, otherwise None."""
    page = parse_page(html)
    contexts = compute_ancestor_contexts(page)
    article_blocks = [
        block
        for block in page.blocks
        if "article" in contexts[block.element].tags
        and contexts[block.element].regions <= ARTICLE_REGIONS
    ]
    article_count = sum(element.tag == "article" for element in page.elements)
    if article_count == 1 and any(
        block.element.tag == "h1" for block in article_blocks
    ):
        return "\n".join(block.text for block in article_blocks)
    return None


def _build_training_chains(batch: pa.RecordBatch) -> Columns:
    return zip(
        *map(
            _build_training_chain,
            batch["html"].to_pylist(),
            batch["main_text"].to_pylist(),
        )
    )


def _build_training_chain(html: str, main_text: str) -> tuple[list | None, ...]:
    """Return a page's features, steps and labels. Blocks that align with a line of `main_text` get label 1."""
    page = parse_page(html)
    if len(page.blocks) > MAX_TRAINING_BLOCKS_PER_PAGE:
        return None, None, None
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    alignment = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    main_indices = {
        start + offset
        for start, _, size in alignment.get_matching_blocks()
        for offset in range(size)
    }
    return *extract_block_features(page), [
        int(i in main_indices) for i in range(len(page.blocks))
    ]
