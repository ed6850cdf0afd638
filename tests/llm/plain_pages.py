"""Reference implementation of HTML text extraction, using the standard library parser."""

from html.parser import HTMLParser

_BLOCK_TAGS = {
    "blockquote",
    "div",
    "h1",
    "h2",
    "h3",
    "li",
    "p",
    "pre",
    "section",
    "td",
    "th",
}


def extract_tag_text(html, tag):
    """Return the text blocks inside ``tag`` elements, separated by blank lines."""
    blocks, depth = [""], 0

    class Parser(HTMLParser):
        def handle_starttag(self, name, attributes, depth_delta=1):
            nonlocal depth
            depth += depth_delta * (name == tag)
            blocks.extend([""] * (name in _BLOCK_TAGS))
            blocks[-1] += " " * (name == "br")

        def handle_endtag(self, name):
            self.handle_starttag(name, [], -1)

        def handle_data(self, data):
            blocks[-1] += data * (depth > 0 and self.cdata_elem is None)

    parser = Parser()
    parser.feed(html)
    parser.close()
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
