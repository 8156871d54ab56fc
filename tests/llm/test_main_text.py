"""All pages in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from footfall.llm.blocks import extract_block_features, extract_leaf_blocks
from footfall.llm.crf import ChainModel, Examples, negative_log_likelihood
from footfall.llm.main_text import (
    extract_main_text,
    load_extractor,
    save_extractor,
    train_extractor,
)
from footfall.llm.queries import page_articles
from footfall.runtime import create_local_dataframe
from tests.llm.support import prose, text

BOILERPLATE_TEMPLATES = (
    '<div class="ad">{}</div>',
    '<span class="ad">{}</span>',
    "</p><audio>{}</audio>",
)


def page(seed):
    """Generate an (HTML, main text) pair, using semantic tags for odd seeds and plain divs for even seeds."""
    rng = random.Random(seed)

    def generate_phrase(max_words):
        return text(prose(rng.random(), rng.randint(max_words // 3, max_words)))

    def wrap_section(tag, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if seed % 2
            else f"<div>{inner_html}</div>"
        )

    lines = [
        generate_phrase(6),
        *(generate_phrase(rng.choice([6, 60])) for _ in range(rng.randint(2, 8))),
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(
        f"<p>{line}"
        + rng.choice(["", "</p>", "</p>", *BOILERPLATE_TEMPLATES]).format(
            generate_phrase(20)
        )
        for line in lines[1:]
    )
    menu = "".join(
        f'<li><a href="/">{line}</a>'
        for line in (generate_phrase(3), generate_phrase(3), lines[0])
    )
    comments = "".join(
        f"<div><p>{generate_phrase(30)}</p></div>" for _ in range(rng.randint(0, 3))
    )
    body = (
        wrap_section("nav", f"<ul>{menu}</ul>")
        + wrap_section("article", article)
        + wrap_section("div id=comments", comments)
    )
    return (
        f"<title>{lines[0]}</title><body>{body}{wrap_section('footer', '&copy; ' + generate_phrase(9))}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled = [*map(page, range(80)), page(0), (None, "x"), ("<p>x", None), ("", "")]
    return train_extractor(
        create_local_dataframe(spark, labelled, "html string, text string")
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a &amp;\n <B>b</B>c<br>d<p>e&nbsp; f &lt;p&gt;", ["a & bc d", "e f <p>"]),
        ('<script>var t="</p>x";</script><style>p{}</style>a<!-- <p>b -->c', ["ac"]),
        ("<div>a<p>b</p>c</div></div>d", ["a", "b", "c", "d"]),
        ('<p title="x > y">1 < 2<svg/> 3<svg><text>4</text></svg>', ["1 < 2 3"]),
        (
            '<div> <span class="ad">a <span>b</span> c</span>d <span class="ad">e</span>',
            ["a b c", "e", "d"],
        ),
        (
            '<p>a <span class="ad">b</span> c<video>d<p>e<audio><b>f</b></audio>',
            ["b", "d", "a c", "f", "e"],
        ),
        (
            '<script data-x="a<b">var z=1;</script foo>a<scripted>b<style media=">">c</STYLE\n>d',
            ["abd"],
        ),
        (
            "<site-footer>a</site-footer><user-name>b</user-name> c<p><x-ad>d</x-ad> e",
            ["a", "b c", "d", "e"],
        ),
        ("<!DOCTYPE html><p> </p>a<script>b", ["a"]),
        ("a &#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["a � A"]),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@pytest.mark.parametrize(
    "html, zones",
    [
        ('<div id="pagefooter">a</div><div id="research">b</div>', ["footer", "page"]),
        (
            '<div itemprop="comment">a</div><cookie-banner>b</cookie-banner><x-ad/>c',
            ["comments", "notice", "page"],
        ),
        (
            '<nav>a</nav><div class="has-sidebar"><h1>b</h1>c</div>',
            ["menu", "page", "page"],
        ),
        ("<form><p>a<p>b</form>", ["page", "page"]),
        ("<aside><h1>a</h1>b</aside>", ["sidebar", "sidebar"]),
        ('<div class="comments">a</div>', ["comments"]),
    ],
)
def test_assigns_zones_to_blocks(html, zones):
    assert [block.element.context.zone for block in extract_leaf_blocks(html)] == zones


@pytest.mark.parametrize(
    "piece",
    '<div>x|<a |<a b="|<!--|<|</p>|<script |<div id=a|<p x= |<hr><x-ad></span>|<video><p>'.split(
        "|"
    ),
)
def test_parses_pathological_html_in_linear_time(piece):
    blocks = extract_leaf_blocks("<p>start" + piece * 50_000)
    assert blocks[0].text.startswith("start") and len(
        extract_block_features(blocks)
    ) == len(blocks)


def test_crf_loss_gradient_and_decoding_match_brute_force():
    rng = np.random.default_rng(1)
    feature_names = list("abcdefgh")
    relations = rng.integers(0, 2, 8)
    examples = Examples(
        np.array([5, 1, 2]),
        rng.integers(0, 2, 8),
        relations,
        np.arange(8),
        np.arange(8),
        feature_names,
    )
    parameters = rng.normal(size=16)
    transitions = parameters[8:].reshape(2, 2, 2)
    model = ChainModel(
        dict(zip(feature_names, parameters.tolist())), transitions.tolist()
    )
    expected_loss = 0
    for steps in (range(5), range(5, 6), range(6, 8)):
        scores = {
            labels: parameters[steps] @ labels
            + sum(
                transitions[index]
                for index in zip(relations[steps[1:]], labels, labels[1:])
            )
            for labels in product((0, 1), repeat=len(steps))
        }
        assert tuple(
            model.decode([feature_names[i] for i in steps], relations[steps])
        ) == max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(examples.labels[steps])]
        )
    loss, gradient = negative_log_likelihood(examples, parameters)
    numerical_gradient = [
        (negative_log_likelihood(examples, parameters + delta)[0] - loss) / 1e-6
        for delta in 1e-6 * np.eye(16)
    ]
    assert loss == pytest.approx(expected_loss)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-4)


def test_held_out_accuracy(spark, model):
    pages = create_local_dataframe(
        spark, map(page, range(1000, 1200)), "html string, wanted string"
    )
    assert extract_main_text(pages, model).where("text = wanted").count() >= 194


def test_keeps_content_with_misleading_attributes_and_drops_inline_boilerplate(
    spark, model
):
    title, first, second, boilerplate = (
        text(prose(seed, size)) for seed, size in enumerate((5, 50, 40, 9))
    )
    templates = [
        '<article class="post tag-advertising"><h1>{0}</h1><p>{1}<p>{2}</article>',
        '<article class="sponsored"><h1>{0}</h1><p>{1}<p>{2}</article>',
        '<article><h1>{0}</h1><p>{1}<section id="side-effects"><p>{2}</section></article>',
        '<article><h1>{0}</h1><p>{1} <span class="ad">{3}</span></p><video>{3}</video><p>{2}</article>',
    ]
    menu = '<nav><ul><li><a href="/">Home</a></ul></nav>'
    pages = create_local_dataframe(
        spark,
        [
            (menu + template.format(title, first, second, boilerplate),)
            for template in templates
        ],
        "html string",
    )
    assert [row.text for row in extract_main_text(pages, model).collect()] == [
        f"{title}\n{first}\n{second}"
    ] * 4


def test_model_round_trips_and_reports_convergence(spark, model, tmp_path, caplog):
    save_extractor(spark, model, str(tmp_path))
    assert load_extractor(spark, str(tmp_path)) == model and model.converged
    labelled = create_local_dataframe(
        spark, map(page, range(9)), "html string, text string"
    )
    assert (
        not train_extractor(labelled, max_iterations=2).converged
        and "did not converge" in caplog.text
    )
    labelled.write.parquet(str(tmp_path / "labelled_pages.parquet"))
    labelled.selectExpr("1L as page_id", "text as url", "html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert (
        page_articles(spark, str(tmp_path))
        .where("text = url and n_chars = length(url)")
        .count()
        == 9
    )


def test_handles_edge_case_inputs_and_very_long_page(spark, model):
    lines = ["Title", *(text(prose(seed, 30)) for seed in range(5_000))]
    long_html = "<article><h1>Title</h1><p>" + "<p>".join(lines[1:])
    cases = [
        (None, ""),
        ("", ""),
        page(1),
        page(1),
        ('<nav><ul><li><a href="/">Home</a>', ""),
    ]
    cases.append((long_html, "\n".join(lines)))
    pages = create_local_dataframe(
        spark, cases, "html string, wanted string"
    ).selectExpr("*", "1 as text")
    assert [
        row.text == row.wanted for row in extract_main_text(pages, model).collect()
    ] == [True] * len(cases)
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_model_trained_on_empty_input_extracts_no_text(spark):
    pages = create_local_dataframe(spark, [page(1)], "html string, text string")
    assert extract_main_text(pages, train_extractor(pages.limit(0))).first().text == ""
