"""Access-log lines taken apart with plain string methods, to compare the jobs' parsing with."""


def line_parts(value):
    """(ip, time, url), or None for a line without all of their marks in order."""
    ip, space, rest = value.partition(" ")
    _, bracket, rest = rest.partition("[")
    time, end, rest = rest.partition("]")
    _, mark, rest = rest.partition("&url=")
    ends = [at for at in (rest.find("&"), rest.find("%26")) if at >= 0]
    return (ip, time, rest[: min(ends)]) if space and bracket and end and mark and ends else None


def visits_store(value, store):
    """Whether a line redirects to a page below `store`, with a plain or an encoded colon."""
    return any(f"&url={scheme}{colon}{store}" in value for scheme in ("http", "https") for colon in (":", "%3A"))


def app_id(url):
    """What follows the first `id=`, plain or encoded; None without one."""
    found = [(at, len(mark)) for mark in ("id=", "id%3D") if (at := url.find(mark)) >= 0]
    return url[sum(min(found)) :] if found else None
