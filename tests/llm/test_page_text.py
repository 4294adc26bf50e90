from tributary.llm import page_text


def test_one_very_long_block_does_not_hide_the_paragraphs():
    lines = ["short line " * 18] * 10 + ["very long " * 5_000] + ["short line " * 18] * 5 + ["Heading"] + ["short line " * 18] * 5
    page = "<body><div>" + "".join(f"<p>{x}</p>" for x in lines) + "</div></body>"
    assert page_text.main_text(page) == "\n".join(x.strip() for x in lines)


def test_names_hide_blocks_but_not_the_article_or_parts_of_sentences():
    text = "The market share of this maker grew again last year, and nobody was surprised."
    marked = text.replace("market share", '<span class="share">market share</span>')
    for page in (
        f'<main class="has-sidebar"><p>{marked}</p></main>', f'<div class="content no-sidebar"><p>{marked}</p></div>',
        f'<article class="post related-topics"><p>{marked}</p></article>', f'<![foo[ b ]]><p>{marked}</p><div class="site-footer">x</div>',
    ):
        assert page_text.main_text(page) == text, page
