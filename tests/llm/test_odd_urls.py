import pytest

from tributary.llm.warc import capture_records


@pytest.mark.parametrize("url", ["http://a]b/x", "http://\u2100.example/x", "http://[::1]/x", "", None])
def test_any_url_can_be_archived(url):
    assert len(capture_records(1, url, b"page", "0" * 64, None, "place")) == 3
