"""Tests for repetition-based and markup-based main text extraction, using synthetic pages."""

import html
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfwave.llm import lookups, page_stream, queries
from halfwave.llm.boilerplate import BoilerplateRules
from halfwave.llm.main_text import extract_main_text, extract_host
from halfwave.llm.page_zones import SURROUNDING, split_blocks
from halfwave.llm.suffix_array import shared_prefixes, suffix_array
from halfwave.llm.tables import SCHEMAS
from tests.llm.corpus import with_call_counter, prose
from tests.support import assert_rows_equal, make_df, read_records


def make_non_semantic_page(page_number, article):
    """Build a page with no semantic markup, a fixed menu and footer, and one of five ads."""
    menu = "".join(f"<li>{word}" for word in prose("menu", 6).split())
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in article)
    return (
        f"<ul>{menu}</ul><div class=x>{prose(f'advert {page_number % 5}', 9)}</div>"
        f"<div class=y>{paragraphs}</div><div class=z>{prose('footer', 20)} page {page_number}</div>"
    )


def extract_texts(spark, pages, **options):
    pages_df = make_df(
        spark, SCHEMAS["pages"], [(i, *page) for i, page in enumerate(pages)]
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


def extract_blocks_by_markup(page):
    blocks = split_blocks(page)
    return [
        text for text, zone in zip(blocks.texts, blocks.zones) if zone != SURROUNDING
    ]


def get_article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<.*?>", article)
    )
    return "\n".join(filter(None, blocks))


def reference_main_texts(pages, rules):
    """Return the main texts of one host's pages, given as non-semantic (CSS class, text) blocks."""

    def get_shingles(css_class, text):
        tokens = ["\n", *text.split(), "\t"]
        tokens += ["\t"] * (8 - len(tokens))
        return [(css_class, *tokens[i : i + 8]) for i in range(len(tokens) - 7)]

    distinct_pages = [
        [shingle for block in page for shingle in get_shingles(*block)]
        for page in set(pages)
    ]
    page_counts = Counter(shingle for page in distinct_pages for shingle in set(page))
    page_counts = {
        shingle: n if n >= rules.min_share * len(distinct_pages) else 1
        for shingle, n in page_counts.items()
    }
    inverse_freqs = defaultdict(list)
    for shingle in sum(distinct_pages, []):
        inverse_freqs[shingle[0]].append(1 / page_counts[shingle])
    class_uniqueness = {
        css_class: np.mean(values) for css_class, values in inverse_freqs.items()
    }
    common_threshold = max(rules.common_pages, rules.common_share * len(distinct_pages))

    def get_word_page_freqs(css_class, text):
        shingle_freqs = [
            page_counts[shingle] for shingle in get_shingles(css_class, text)
        ]
        return np.array(
            [
                max(shingle_freqs[max(i - 6, 0) : i + 2])
                for i in range(len(text.split()))
            ]
        )

    def remove_boilerplate(page):
        blocks = [
            (css_class, text, get_word_page_freqs(css_class, text))
            for css_class, text in page
        ]
        weights = Counter()
        for css_class, _, freqs in blocks:
            weights[css_class] += (1 / freqs).sum() * class_uniqueness[css_class]
        main_class = max(weights, key=weights.get)
        main_indices = [i for i, block in enumerate(blocks) if block[0] == main_class]
        main_uniqueness = np.mean(
            1 / np.concatenate([blocks[i][2] for i in main_indices])
        )
        body = {i: blocks[i][2] for i in range(main_indices[0], main_indices[-1] + 1)}
        removed = {
            i
            for i, freqs in body.items()
            if len(freqs) >= 6 and np.mean(freqs >= common_threshold) >= 0.7
        }
        if 2 * sum(len(body[i]) for i in removed) >= sum(map(len, body.values())):
            removed.clear()
        for i, (css_class, _, freqs) in enumerate(blocks):
            is_template_slot = (
                class_uniqueness[css_class]
                <= rules.place_ratio * class_uniqueness[main_class]
            )
            if i not in body and (
                is_template_slot
                or np.mean(1 / freqs) <= rules.block_ratio * main_uniqueness
            ):
                removed.add(i)
        return "\n".join(
            text for i, (_, text, _) in enumerate(blocks) if i not in removed
        )

    return list(map(remove_boilerplate, pages))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=15), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_suffix_array_matches_brute_force(pages, length):
    tokens = [token for i, page in enumerate(pages) for token in [*page, 3 + i]]
    page_ids = [i for i, page in enumerate(pages) for _ in range(len(page) + 1)]
    prefixes = [tokens[i : i + length] for i in range(len(tokens))]
    assert [prefixes[i] for i in suffix_array(np.array(tokens), length)[0]] == sorted(
        prefixes
    )

    pages_by_prefix = defaultdict(set)
    for page_id, prefix in zip(page_ids, prefixes):
        pages_by_prefix[tuple(prefix)].add(page_id)
    result = shared_prefixes(
        np.array(tokens), np.arange(len(tokens)), np.array(page_ids), length
    )
    counts = [(tuple(prefixes[i]), n_pages) for i, n_pages in zip(*result)]
    assert sorted(counts) == sorted(
        (prefix, len(ids)) for prefix, ids in pages_by_prefix.items()
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp;\n b&nbsp;&#233;&#x41;&lt;p&gt; <b>bo</b>ld<br>z",
            ["a & b éA<p> bold", "z"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<p hidden>h<p style='display: none'>n<p title='a>b'>1 < 2", ["1 < 2"]),
        (
            "<header>h</header><nav>n</nav>x<aside>a</aside><form>f</form><footer>f",
            ["x"],
        ),
        (
            "<div class='cookieNotice'>c</div><div class=read>x</div><ol id=comments><li>c",
            ["x"],
        ),
        (
            "u<article><header><h1>t</h1></header><p>x<div class=ad>a</div></article>u",
            ["t", "x"],
        ),
        ("<h1>title</h1><p>u</p><article>the story</article>", ["title", "the story"]),
        (
            "<main><p>story<div class=comments><article>a long remark</article></div>",
            ["story"],
        ),
        (
            "<form><div class=with-sidebar><h1>t</h1><p>tale<nav>n</nav></div></form>",
            ["t", "tale"],
        ),
        (
            "<p>a <a>much</a> longer tale<article><a>next</a></article>",
            ["a much longer tale"],
        ),
        (
            "<table><tr><td class=menu>m<td>a<tr><td>b</table><![odd]>c &amp",
            ["a", "b", "c &"],
        ),
        (
            "<!DOCTYPE x><?y?><SCRIPT>a<b</Script >1<svg/>2<!--->3<br/>4<!-- <p>c",
            ["123", "4"],
        ),
        ("<div CLASS = menu data-to=/a/>m</div><p a=b'c>x</p><p title='cut off", ["x"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_html_parsing_matches_browser_behavior(page, blocks):
    assert extract_blocks_by_markup(page) == blocks


@pytest.mark.parametrize(
    "layout",
    [
        "<nav>{other}</nav><article class='post tag-social'><h1>{title}</h1>{one}{two}</article>",
        "<nav>{other}</nav><article class=has-comments><h1>{title}</h1>{one}{two}</article>",
        "<p>{other}<p>{other}<article class=sponsored><h1>{title}</h1>{one}{two}</article>",
        "<div class='layout has-sidebar'><main><article><h2>{title}</h2>{one}{two}",
        "<div class=sidebar-left><article><h2>{title}</h2>{one}{two}</article><aside>{other}",
        "<p>Hello</p><article class='post sponsored'><h2>{title}</h2>{one}{two}</article>",
        "<h1>Site</h1><main><article class=sponsored><h1>{title}</h1>{one}{two}</article></main>",
        "<p>{other}</p><article class=social><h2>{title}</h2>{one}{two}</article>",
        "<p>{other}</p><div class=sidebar><article><h2>{title}</h2>{one}{two}</article></div>",
        "<main><h1>{title}</h1>{one}{two}</main><aside><article><p>{other}</article></aside>",
        "<main><h2>{title}</h2>{one}{two}<aside><article><p>{other}</article></aside></main>",
        "<main><h1>{title}</h1>{one}{two}</main><div class=sidebar><article><h2>b</h2>{other}",
        "<main><article><h1>{title}</h1>{one}{two}</article><div class=related><article>{other}",
        "<div><h1>{title}</h1>{one}{two}</div><article class=sponsored><h2>Offer</h2>{other}",
        "<header><h1>Site</h1><p>{other} {other}</header><div><h2>{title}</h2>{one}{two}</div>",
        "<form><nav>{other}</nav><article><h2>{title}</h2>{one}{two}</article></form>",
        "<form><div class=menu>{other}</div><h2>{title}</h2>{one}{two}</form>",
        "<div class=sidebar-right><h2>{title}</h2>{one}{two}</div>",
        "<article><h1>{title}</h1>{one}<section id=related-work>{two}</section></article>",
        "<article><h2 id=market-share>{title}</h2>{one}<div class=notice>{two}</div></article>",
        "<article><h1>{title}</h1>{one}{two}<div class=share-this>Tell: <a>mail</a> <a>feed</a>",
        "<div><h1>{title}</h1>{one}</div><div class=more>{two}</div>",
        "<div><h1>{title}</h1>{one}{two}</div><div id=disqus_thread><p>{other}</div>",
        "<div><h1>{title}</h1>{one}{two}</div><div id=kommentare><p>{other}<p>{other}</div>",
        "<div><h1>{title}</h1>{one}{two}</div><ol class=commentlist>{remark}</ol>",
        "<div><h1>{title}</h1>{one}{two}</div><div id=q><h3>Views</h3><ol>{remark}{remark}</ol>",
        "<body><h1>{title}</h1>{one}{two}<ul class=voices>{remark}{remark}{remark}</ul>",
        "<div><h1>{title}</h1>{one}{two}</div><div id=q><div>Well said.</div><div>No!</div></div>",
        "<div><h1>{title}</h1>{one}{two}</div><div class=comment-content><p>{other}</div>",
        "<article><h1>{title}</h1>{one}{two}<div class=commentAuthor>a reader</div></article>",
        "<article><h1>{title}</h1>{one}{two}<h3>2 Responses</h3><ol>{remark}{remark}</ol>",
        "<article><h1>{title}</h1>{one}{two}<div><p>Reader comments<ul>{remark}{remark}</ul></div>",
        "<article><h1>{title}</h1>{one}{two}<section>{nested}{nested}</section></article>",
        "<article><h1>{title}</h1>{one}<a class=ad><h3>Offer</h3><p>Buy it</p></a>{two}</article>",
        "<span class=ad><article><h1>{title}</h1>{one}{two}</article></span>",
    ],
)
def test_keeps_article_regardless_of_class_names_and_detects_comments_by_structure(
    layout,
):
    title = prose("title", 5)
    first_paragraph = prose(1, 25)
    second_paragraph = prose(2, 15)
    other_text = prose("other", 60)
    comment = f"<li><div class=who>a reader</div><p>{other_text}</li>"
    parts = {
        "one": f"<p>{first_paragraph}</p>",
        "two": f"<p>{second_paragraph}</p>",
        "other": other_text,
        "remark": comment,
    }
    nested_comment = "<article><footer>a reader</footer><p>Well said.</p></article>"
    page = layout.format(title=title, nested=nested_comment, **parts)
    assert extract_blocks_by_markup(page) == [title, first_paragraph, second_paragraph]


@pytest.mark.parametrize(
    "rest",
    [
        "</div><div class=text><div><h2>a</h2><p>{0}</div><div><h2>b</h2><p>{0}</div></div>",
        "</div><div class=text><p>{0}<p>{0}</div>",
        "</div><ul><li>{0}<li>{0}</ul>",
        "<ol><li><div>first</div><p>{0}<li><div>second</div><p>{0}</ol></div>",
    ],
)
def test_sections_and_lists_are_not_classified_as_comments(rest):
    page = f"<div class=lead><p>{prose('lead', 60)}</p>{rest.format(prose('part', 20))}"
    assert extract_blocks_by_markup(page) == split_blocks(page).texts


@pytest.mark.parametrize(
    "rest",
    [
        "<h3>Steps</h3><ol><li><div>first</div><p>{0}<li><div>second</div><p>{0}</ol>",
        "<h3>Kinds of comments</h3><ol><li><div>line</div><p>{0}<li><div>block</div><p>{0}</ol>",
        "<section><h2>Comments</h2><div>{0}</div><div>{0}</div></section>",
        "<div>" + "<article><div>at noon</div><p>{0}</article>" * 5 + "</div>",
    ],
)
def test_keeps_steps_sections_and_updates_inside_article(rest):
    page = (
        f"<article><p>{prose('lead', 60)}</p>{rest.format(prose('part', 20))}</article>"
    )
    assert extract_blocks_by_markup(page) == split_blocks(page).texts


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>one <span class=ad>Buy <span>this</span> now</span> tale", ["one tale"]),
        (
            "<p>tale <ins id=ad-slot-1><a>a link far longer than the tale</a></ins>",
            ["tale"],
        ),
        (
            "<p>a tale</p><span class='big advert'>Buy</span><p>goes on",
            ["a tale", "goes on"],
        ),
        (
            "<div>a long tale<a class=ad><div>Buy</div></a>goes on",
            ["a long tale", "goes on"],
        ),
        ("<p>one <span class=ad>open tale<p>goes on", ["one open tale", "goes on"]),
        (
            "<p>an <i class=ad-hoc>odd</i> <a class=sponsored>tale</a> ends",
            ["an odd tale ends"],
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
    ],
)
def test_inline_ad_removal_preserves_surrounding_text(page, blocks):
    assert extract_blocks_by_markup(page) == blocks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/!-[&#;= x9"', "<p>", "<li>", "</b>", "<b>", "<nav>", "<h1>"]
        )
    )
)
def test_parser_handles_arbitrary_input(parts):
    assert all(
        text == " ".join(text.split()) != ""
        for text in split_blocks("".join(parts)).texts
    )


def test_zone_detection_handles_arbitrary_nesting_of_ads_and_comments():
    tags = "article div li ol p h1 h3 span a".split()
    parts = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    parts += [
        "<span class=ad>",
        "<a id=ads>",
        "Comments",
        "x",
        " ",
        prose("long", 30),
    ] * 2
    rng = random.Random(0)
    for _ in range(5000):
        blocks = split_blocks("".join(rng.choices(parts, k=rng.randrange(60))))
        assert len(set(map(len, blocks))) == 1 and all(blocks.texts)


@pytest.mark.parametrize("batch_bytes", [1 << 21, 100_000])
def test_detects_template_from_repetition_alone(spark, batch_bytes):
    articles = [[prose(f"{i} {part}", 30) for part in range(3)] for i in range(400)]
    articles[1] = articles[0]
    articles[3][1] = articles[2][1]
    pages = [
        (f"https://a.example/{i}", make_non_semantic_page(i, article))
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, batch_bytes=batch_bytes) == list(
        map("\n".join, articles)
    )


@pytest.mark.parametrize("batch_pages", [1, 256])
def test_repeats_are_counted_per_host_across_batches(spark, batch_pages):
    articles = [prose(i, 40) for i in range(20)]
    ad_pages = [
        (
            "//a.example",
            f"<div class=x>{prose(f'advert {i // 2}', 12)}</div><p>{article}",
        )
        for i, article in enumerate(articles)
    ]
    boilerplate_pages = [
        ("//b.example", f"<article>{text}<p>{prose('plea', 10)}") for text in articles
    ]
    assert (
        extract_texts(spark, ad_pages + boilerplate_pages, batch_pages=batch_pages)
        == 2 * articles
    )


@pytest.mark.parametrize("batch_pages", [1, 256, 10**6])
def test_duplicate_pages_do_not_mask_boilerplate_at_any_batch_size(spark, batch_pages):
    articles = [prose(i, 20) for i in range(600)]
    pages = [f"<article><p>{text}<p>{prose('plea', 10)}" for text in articles[:400]]
    pages += [f"<article><p>{text}" for text in articles[400:]] * (
        20 if batch_pages > 1 else 2
    )
    actual = extract_texts(
        spark, [("//a.example", page) for page in pages], batch_pages=batch_pages
    )
    assert actual == (articles + articles[400:] * 19)[: len(pages)]


def test_boilerplate_removal_matches_reference_implementation(spark, monkeypatch):
    rng = random.Random(0)
    rules = BoilerplateRules(min_share=0.1)

    def make_page(page_number):
        def sample_from_pool(name, pool_size, n_words):
            return prose(f"{name} {int(pool_size * rng.random() ** 2)}", n_words)

        body = [
            ("text", prose(f"{page_number % 70} {i}", rng.randrange(1, 30)))
            for i in range(3)
        ]
        quote = (
            "text",
            f"{sample_from_pool('quote', 8, 12)} {prose(page_number, rng.randrange(8))}".strip(),
        )
        footer = (
            "end",
            f"{sample_from_pool('end', 30, 9)} {prose(-page_number, rng.randrange(9))}".strip(),
        )
        return (
            ("top", sample_from_pool("top", 12, 3)),
            body[0],
            quote,
            *body[1:],
            footer,
        )

    pages_by_host = {
        host: list(map(make_page, range(n)))
        for host, n in (("a", 150), ("b", 12), ("c", 1))
    }
    pages_by_host["a"] += pages_by_host["a"][:10] * 8
    pages = [
        (
            f"//{host}",
            "".join(f"<p class={css_class}>{text}" for css_class, text in blocks),
        )
        for host, host_pages in pages_by_host.items()
        for blocks in host_pages
    ]
    n_parsed = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        page_stream, "split_blocks", with_call_counter(split_blocks, n_parsed)
    )
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    expected = [
        text
        for host_pages in pages_by_host.values()
        for text in reference_main_texts(host_pages, rules)
    ]
    assert extract_texts(spark, pages, rules=rules, batch_pages=50) == expected
    assert len({text.count("\n") for text in expected}) > 2 and n_parsed.value == len(
        pages
    )


def test_keeps_near_duplicate_text_and_removes_repeated_suspect_blocks(spark):
    paragraphs = [prose(i, 30) for i in range(3)]
    promo = prose("offer", 12)
    datelines = ["Updated Monday", "Updated Friday"]
    pages = [
        ("//a", f"<div>{dateline}</div><div><p>{'<p>'.join(paragraphs)}</div>")
        for dateline in datelines
    ]
    pages += [
        ("//b", f"<p>{dateline}<p>{'<p>'.join(paragraphs)}") for dateline in datelines
    ]
    pages += [
        ("//c", f"<article><p>{text}<div class=newsletter>{promo}")
        for text in paragraphs[:2]
    ]
    assert (
        extract_texts(spark, pages)
        == ["\n".join([dateline, *paragraphs]) for dateline in datelines] * 2
        + paragraphs[:2]
    )


def test_keeps_article_headline_repeated_in_sidebars(spark):
    articles = [[prose(f"headline {i}", 10), prose(i, 40)] for i in range(8)]
    pages = [
        (
            "//a.example",
            f"<article><h1>{title}</h1><p>{body}</article><aside>{articles[0][0]}",
        )
        for title, body in articles
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, articles))


def test_removes_article_text_only_if_on_most_pages_of_same_host(spark):
    boilerplate = prose("plea", 10)
    quote = prose("quote", 40)
    articles = [[prose(i, 30), *[quote] * (i < 3)] for i in range(9)]
    pages = [
        (
            f"//{'ab'[i // 8]}.example/{i}",
            f"<article><p>{'<p>'.join([*paragraphs, boilerplate])}</article>",
        )
        for i, paragraphs in enumerate(articles)
    ]
    articles[8].append(boilerplate)
    assert extract_texts(spark, pages) == list(map("\n".join, articles))


def test_each_edge_case_row_produces_one_output_row(spark):
    long_text = prose("long", 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "plain"),
        *[(3, "//a", f"<p>{long_text}")] * 2,
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], rows).selectExpr(
        "*", "1 text", "2 batch", "3 n_batches"
    )
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, "x", "plain"),
        *[(3, "//a", long_text)] * 2,
    ]
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "url", "text"), expected
    )


def test_extract_host_handles_url_variants(spark):
    urls = [
        "HTTPS://me@A.example:8/x@y?z",
        "//a.example#t",
        "a.example:8/x",
        "ftp://[::1]/",
        None,
    ]
    hosts_df = make_df(spark, "url string", [(url,) for url in urls]).select(
        extract_host("url")
    )
    assert [row[0] for row in hosts_df.collect()] == [*["a.example"] * 3, "[::1]", ""]


def test_page_texts_query_returns_exact_article_text(spark, sample_dir):
    texts = [
        (page, get_article_text(page["html"]))
        for page in read_records(sample_dir, "pages")
    ]
    expected = [(page["page_id"], page["url"], text, len(text)) for page, text in texts]
    result = queries.page_texts(spark, sample_dir).collect()
    assert_rows_equal([row[:4] for row in result], expected)
    assert any(row.n_repeated_blocks for row in result)


def test_extracts_sample_articles_without_semantic_markup(spark, sample_dir):
    pages = [page["html"] for page in read_records(sample_dir, "pages")]
    non_semantic_pages = [
        re.sub(r'(?<=[</])(article|nav|footer|div class="ad")>', "div>", page)
        for page in pages
    ]
    actual = extract_texts(
        spark,
        [(f"//{i % 5}.example", page) for i, page in enumerate(non_semantic_pages)],
    )
    assert (
        np.mean([text == get_article_text(page) for text, page in zip(actual, pages)])
        >= 0.9
    )
