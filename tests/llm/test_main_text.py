import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.corpus import read_corpus
from tallyworks.llm.html_tokens import MARKED, tokenize_html
from tallyworks.llm.main_text import (
    ExtractionWeights,
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    learn_weights,
    extract_page_text,
)
from tests.llm.texts import bag, generate_prose, with_extra_columns
from tests.support import sample_folder

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP = st.sampled_from(
    [" ", *"< > </ <! <![ <? -- &# ; ' = p a nav article script br x 9".split()]
)


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return a synthetic (html, main text) pair with no semantic markup separating the article from boilerplate."""
    rng = random.Random(seed)
    links = "".join(
        f"<td><a href='/'>{generate_prose(seed + n, 4)}</a></td>" for n in range(6)
    )
    blocks = [
        generate_prose(seed * 100 + n, rng.choice([2, 5, 30, 80])) for n in range(7)
    ]
    article = "".join(f"<div>{block}</div>" for block in blocks)
    teaser = f"<section><p>{generate_prose(seed + 50, 9)}</p></section>"
    return (
        f"<body>{teaser}<table>{links}</table>{article}<table>{links}</table>{teaser}</body>",
        "\n".join(blocks),
    )


@given(st.lists(st.integers(-9, 9), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    indices = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[i:j]) for i in indices for j in indices
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  words\n&amp; &#233;&nbsp;&lt;b&gt; AT&T", "just words & é <b> AT&T"),
        (
            "<article><h1>A</h1><p><b>un</b>broken<br>line<p>Z.</article>",
            "A\nunbroken\nline\nZ.",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>only this",
            "only this",
        ),
        ("<nav><a>Home</a></nav><footer>small print</footer>", ""),
        (
            "<article><p>a<div class='ad-slot'>buy</div><p>b<div id=readerComments><p>nice</div></article>",
            "a\nb",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p hidden>x<p>Body</article>",
            "Title\nBody",
        ),
        (
            "<main><article>one two three four</article><article>a teaser</article></main>",
            "one two three four",
        ),
        (
            "<form><article><ul><li class=share>x<li><a>kept</a></ul></article></form>",
            "kept",
        ),
        (
            "<body class='sidebar'><div class='has-sidebar'><![if x]><![y]]><p>cut off <a href='",
            "cut off",
        ),
    ],
)
def test_extract_page_text(html, text):
    assert extract_page_text(html, ExtractionWeights()) == text


@settings(deadline=None)
@given(st.lists(MARKUP).map("".join))
def test_word_scores_are_non_negative_and_tag_scores_non_positive(html):
    tokens = tokenize_html(html)
    for token, score, is_boilerplate in zip(tokens, *ExtractionWeights().score(tokens)):
        assert score >= 0 if token.text else score < 0 or is_boilerplate and score == 0
    assert "  " not in extract_page_text(html, ExtractionWeights())


def test_learned_weights_generalize_to_held_out_pages(spark):
    training_rows = [*map(unmarked_page, range(60)), (None, None)]
    weights = learn_weights(
        spark.createDataFrame(training_rows, "html string, text string")
    )
    held_out = list(map(unmarked_page, range(100, 200)))
    assert (
        sum(extract_page_text(html, weights) == text for html, text in held_out) >= 98
    )
    assert (
        sum(
            extract_page_text(html, ExtractionWeights()) == text
            for html, text in held_out
        )
        < 60
    )


def generate_page(seed: int, tag: str) -> tuple[str, str]:
    """Return a synthetic (html, main text) pair in one of four layouts, using class names absent from the priors."""
    blocks = [generate_prose(seed * 100 + n, (6, 40, 3, 70, 20)[n]) for n in range(5)]
    title, *body = f"<h1>{blocks[0]}</h1>", *(f"<p>{block}</p>" for block in blocks[1:])
    boilerplate = "".join(
        f"<p>{generate_prose(-seed - n, 60)}</p>" for n in range(1, 3)
    )
    layouts = [
        f"<div class=rail>{boilerplate}</div><{tag} class=story>{title}{''.join(body)}</{tag}>",
        f"<{tag} id=texte>{title}{''.join(body)}</{tag}><div id=reactions>{boilerplate}</div>",
        f"<table><td class=left>{boilerplate}<td><{tag}>{title}{''.join(body)}</{tag}></table>",
        f"<form><div class=teasers>{boilerplate}</div><{tag}>{title}{''.join(body)}</{tag}></form>",
    ]
    return layouts[seed % 4], "\n".join(blocks)


def test_weights_learned_from_markup_generalize_to_unmarked_pages(spark):
    pages_df = spark.createDataFrame(
        [(seed, "", generate_page(seed, "article")[0]) for seed in range(1, 200)],
        PAGES_SCHEMA,
    )
    weights = learn_weights(label_by_markup(pages_df))
    held_out = [generate_page(seed, "div") for seed in range(300, 400)]
    assert MARKED not in weights.cues
    assert (
        sum(extract_page_text(html, weights) == text for html, text in held_out) == 100
    )
    assert (
        sum(
            extract_page_text(html, ExtractionWeights()) == text
            for html, text in held_out
        )
        < 10
    )


def test_keeps_article_despite_misleading_markup_and_drops_nested_boilerplate(spark):
    learned_weights = learn_weights(
        label_by_markup(read_corpus(spark, sample_folder("sf0.01"), "pages"))
    )
    first, second, boilerplate = (
        f"<p>{generate_prose(seed, 40)}</p>" for seed in (1, 2, 3)
    )
    skip_link = "<a href='#main'>Skip to content</a>"
    pages = [
        f"{skip_link}<div class='content-sidebar-wrap'><article>{first}{second}</article></div>",
        f"{skip_link}<form><article>{first}{second}</article></form>",
        f"<form><div>{first}{second}</div></form>",
        f"<article class='post comments-open'>{first}{second}</article>",
        f"<article>{first}<section id='related-work'>{second}</section></article>",
        f"<article><section id='social-impact'>{first}</section>{second}</article>",
        f"<article>{first}<div class=ad>{boilerplate}</div>{second}<div id=comments>{boilerplate * 9}</div></article>",
        f"<div>{first}<ul class='related-posts'>{'<li><a>More news</a>' * 30}</ul>{second}</div>",
    ]
    for weights in (learned_weights, ExtractionWeights()):
        assert [extract_page_text(html, weights) for html in pages] == [
            f"{generate_prose(1, 40)}\n{generate_prose(2, 40)}"
        ] * len(pages)


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(1, 50_000)
    rows = [
        (1, "u", "<div>Menu text</div><article><p>Short.</p></article>", "Short."),
        (1, "u", "<div>Menu text</div><article><p>Short.</p></article>", "Short."),
        (None, None, None, ""),
        (2, "", "", ""),
        (
            3,
            "v",
            "<div>" * 5_000 + long_text + f"&#{'9' * 5_000};",
            long_text + "\ufffd",
        ),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA), "text feature"
    )
    extracted_df = extract_main_text(pages_df, learn_weights(label_by_markup(pages_df)))
    assert bag(extracted_df.collect()) == bag(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert learn_weights(label_by_markup(pages_df)) == ExtractionWeights()
    assert extract_main_text(pages_df, ExtractionWeights()).collect() == []
