"""A Turtle 1.1 reader producing the quad layout of one document.

Used inside Spark tasks (see :mod:`sylva.sources.ingest`): each call parses one
file and returns its distinct triples, or raises :class:`TurtleError`, in which
case the whole file is set aside. Supported: ``@prefix``/``@base`` and their
SPARQL forms, relative IRIs, prefixed names with escapes, ``a``, blank node
labels, ``[ ... ]`` property lists, collections, short and long strings with
escapes, language tags, datatypes, numbers, booleans and comments.
"""

from __future__ import annotations

import re

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE, RDF_FIRST, RDF_REST, RDF_NIL = RDF + "type", RDF + "first", RDF + "rest", RDF + "nil"
LANG_STRING, XSD_STRING = RDF + "langString", XSD + "string"


class TurtleError(ValueError):
    """The text is not a valid Turtle document."""


_PN_CHARS_BASE = (
    "A-Za-zÀ-ÖØ-öø-˿Ͱ-ͽͿ-῿‌-‍"
    "⁰-↏Ⰰ-⿯、-퟿豈-﷏ﷰ-�\U00010000-\U000EFFFF")
_PN_CHARS_U = _PN_CHARS_BASE + "_"
_PN_CHARS = _PN_CHARS_U + r"\-0-9·̀-ͯ‿-⁀"
_PN_PREFIX = f"[{_PN_CHARS_BASE}](?:[{_PN_CHARS}.]*[{_PN_CHARS}])?"
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_PN_LOCAL = (f"(?:[{_PN_CHARS_U}:0-9]|{_PLX})"
             f"(?:(?:[{_PN_CHARS}.:]|{_PLX})*(?:[{_PN_CHARS}:]|{_PLX}))?")

_TOKEN = re.compile(r"""
  (?P<ws>(?:[ \t\r\n]|\#[^\r\n]*)+)
| (?P<iri><(?:[^<>"{}|^`\\\x00-\x20]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+>)
| (?P<long1>\"\"\"(?:[^"\\]|\\.|"(?!""))*\"\"\")
| (?P<long2>'''(?:[^'\\]|\\.|'(?!''))*''')
| (?P<str1>"(?:[^"\\\r\n]|\\.)*")
| (?P<str2>'(?:[^'\\\r\n]|\\.)*')
| (?P<lang>@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*)
| (?P<dtmark>\^\^)
| (?P<bnode>_:[""" + _PN_CHARS_U + r"""0-9](?:[""" + _PN_CHARS + r""".]*[""" + _PN_CHARS + r"""])?)
| (?P<double>[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+))
| (?P<decimal>[+-]?[0-9]*\.[0-9]+)
| (?P<integer>[+-]?[0-9]+)
| (?P<pname>(?:""" + _PN_PREFIX + r""")?:(?:""" + _PN_LOCAL + r""")?)
| (?P<sparql_kw>(?i:PREFIX|BASE)(?![""" + _PN_CHARS + r""":]))
| (?P<word>true|false|a)(?![""" + _PN_CHARS + r""":])
| (?P<punct>[.;,\[\]()])
""", re.VERBOSE)

_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))", re.S)


def _unescape_string(text: str) -> str:
    def repl(m: re.Match) -> str:
        if m.group(1) or m.group(2):
            return _codepoint(m.group(1) or m.group(2))
        ch = m.group(3)
        if ch not in _ECHAR:
            raise TurtleError(f"bad escape \\{ch}")
        return _ECHAR[ch]

    return _ESCAPE.sub(repl, text)


def _codepoint(hexdigits: str) -> str:
    cp = int(hexdigits, 16)
    if cp > 0x10FFFF or 0xD800 <= cp <= 0xDFFF:
        raise TurtleError("escaped code point out of range")
    return chr(cp)


def _unescape_iri(text: str) -> str:
    def repl(m: re.Match) -> str:
        if m.group(1) or m.group(2):
            ch = _codepoint(m.group(1) or m.group(2))
            if ch in '<>"{}|^`\\' or ord(ch) <= 0x20:
                raise TurtleError("escaped character not allowed in IRI")
            return ch
        raise TurtleError("bad escape in IRI")

    return _ESCAPE.sub(repl, text)


# Scheme, authority, path, query and fragment, each with its mark.
_IRI_PARTS = re.compile(r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S)


def _without_dots(path: str) -> str:
    kept: list[str] = []
    segments = path.split("/")
    for k, segment in enumerate(segments):
        last = k == len(segments) - 1
        if segment == "..":
            if kept and kept != [""]:
                kept.pop()
        if segment not in (".", ".."):
            kept.append(segment)
        elif last:
            kept.append("")
    return "/".join(kept)


def resolve_iri(base: str, relative: str) -> str:
    """A relative IRI under a base of any scheme (RFC 3986, section 5.2)."""
    scheme, host, path, query, _ = (x or "" for x in _IRI_PARTS.fullmatch(base).groups())
    _, own_host, own_path, own_query, fragment = _IRI_PARTS.fullmatch(relative).groups()
    if own_host is not None:
        host, path, query = own_host, _without_dots(own_path), own_query or ""
    elif own_path:
        folder = "/" if host and not path else path[:path.rfind("/") + 1]
        path = _without_dots(own_path if own_path.startswith("/") else folder + own_path)
        query = own_query or ""
    elif own_query is not None:
        query = own_query
    return scheme + host + path + query + (fragment or "")


def _tokenize(text: str) -> list[tuple[str, str]]:
    tokens = []
    pos, n = 0, len(text)
    if text.startswith("﻿"):
        pos = 1
    while pos < n:
        if text.startswith("@prefix", pos) or text.startswith("@base", pos):
            word = "@prefix" if text.startswith("@prefix", pos) else "@base"
            end = pos + len(word)
            if end < n and re.match(r"[A-Za-z0-9\-]", text[end]):
                m = _TOKEN.match(text, pos)
            else:
                tokens.append(("directive", word))
                pos = end
                continue
        else:
            m = _TOKEN.match(text, pos)
        if m is None or m.end() == pos:
            raise TurtleError(f"unexpected text at offset {pos}: {text[pos:pos + 20]!r}")
        kind = m.lastgroup
        if kind != "ws":
            tokens.append((kind, m.group()))
        pos = m.end()
    tokens.append(("eof", ""))
    return tokens


class _Parser:
    def __init__(self, text: str):
        self.tokens = _tokenize(text)
        self.i = 0
        self.base: str | None = None
        self.prefixes: dict[str, str] = {}
        self.triples: set[tuple] = set()
        self.bnodes: dict[str, str] = {}
        self.counter = 0

    # -- helpers -----------------------------------------------------------
    def peek(self) -> tuple[str, str]:
        return self.tokens[self.i]

    def take(self) -> tuple[str, str]:
        tok = self.tokens[self.i]
        self.i += 1
        return tok

    def expect(self, value: str) -> None:
        kind, text = self.take()
        if text != value or kind not in ("punct",):
            raise TurtleError(f"expected {value!r}, found {text!r}")

    def fresh(self) -> str:
        self.counter += 1
        return f"_:b{self.counter}"

    def named_bnode(self, label: str) -> str:
        if label not in self.bnodes:
            self.bnodes[label] = self.fresh()
        return self.bnodes[label]

    def resolve(self, iri: str) -> str:
        if self.base is None or re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", iri):
            return iri
        return resolve_iri(self.base, iri)

    def iri_token(self, text: str) -> str:
        return self.resolve(_unescape_iri(text[1:-1]))

    def pname(self, text: str) -> str:
        prefix, _, local = text.partition(":")
        if prefix not in self.prefixes:
            raise TurtleError(f"undefined prefix {prefix!r}")
        local = re.sub(r"\\(.)", r"\1", local)
        return self.prefixes[prefix] + local

    # -- grammar -----------------------------------------------------------
    def document(self) -> None:
        while self.peek()[0] != "eof":
            self.statement()

    def statement(self) -> None:
        kind, text = self.peek()
        if kind == "directive":
            self.take()
            if text == "@prefix":
                self.prefix_decl()
            else:
                self.base_decl()
            self.expect(".")
        elif kind == "sparql_kw":
            self.take()
            if text.upper() == "PREFIX":
                self.prefix_decl()
            else:
                self.base_decl()
        else:
            self.triples_stmt()
            self.expect(".")

    def prefix_decl(self) -> None:
        kind, text = self.take()
        if kind != "pname" or not text.endswith(":") or text.count(":") != 1:
            raise TurtleError("bad prefix name")
        kind2, iri = self.take()
        if kind2 != "iri":
            raise TurtleError("prefix needs an IRI")
        self.prefixes[text[:-1]] = self.iri_token(iri)

    def base_decl(self) -> None:
        kind, iri = self.take()
        if kind != "iri":
            raise TurtleError("base needs an IRI")
        self.base = self.iri_token(iri)

    def triples_stmt(self) -> None:
        kind, text = self.peek()
        if text == "[":
            empty = self.tokens[self.i + 1][1] == "]"
            subject = self.blank_node_property_list()
            if empty or self.peek()[1] != ".":  # an empty node alone states nothing and isn't valid
                self.predicate_object_list(subject)
        else:
            subject = self.subject()
            self.predicate_object_list(subject)

    def subject(self) -> tuple:
        kind, text = self.take()
        if kind == "iri":
            return ("iri", self.iri_token(text))
        if kind == "pname":
            return ("iri", self.pname(text))
        if kind == "bnode":
            return ("bnode", self.named_bnode(text[2:]))
        if text == "(":
            return self.collection()
        raise TurtleError(f"bad subject {text!r}")

    def predicate_object_list(self, subject: tuple) -> None:
        while True:
            pred = self.verb()
            self.object_list(subject, pred)
            if self.peek()[1] != ";":
                return
            while self.peek()[1] == ";":
                self.take()
            if self.peek()[1] in (".", "]") or self.peek()[0] == "eof":
                return

    def verb(self) -> str:
        kind, text = self.take()
        if kind == "word" and text == "a":
            return RDF_TYPE
        if kind == "iri":
            return self.iri_token(text)
        if kind == "pname":
            return self.pname(text)
        raise TurtleError(f"bad predicate {text!r}")

    def object_list(self, subject: tuple, pred: str) -> None:
        while True:
            obj = self.object()
            self.emit(subject, pred, obj)
            if self.peek()[1] != ",":
                return
            self.take()

    def emit(self, subject: tuple, pred: str, obj: tuple) -> None:
        if subject[0] == "literal":
            raise TurtleError("literal subject")
        self.triples.add((subject[1], pred) + obj)

    def object(self) -> tuple:
        kind, text = self.peek()
        if kind == "iri":
            self.take()
            return (self.iri_token(text), "iri", None, None)
        if kind == "pname":
            self.take()
            return (self.pname(text), "iri", None, None)
        if kind == "bnode":
            self.take()
            return (self.named_bnode(text[2:]), "bnode", None, None)
        if text == "[":
            node = self.blank_node_property_list()
            return (node[1], "bnode", None, None)
        if text == "(":
            self.take()
            node = self.collection()
            return (node[1], node[0], None, None)
        if kind in ("str1", "str2", "long1", "long2"):
            self.take()
            quote = 3 if kind.startswith("long") else 1
            value = _unescape_string(text[quote:-quote])
            nk, nt = self.peek()
            if nk == "lang":
                self.take()
                return (value, "literal", LANG_STRING, nt[1:].lower())
            if nk == "dtmark":
                self.take()
                dk, dt = self.take()
                if dk == "iri":
                    return (value, "literal", self.iri_token(dt), None)
                if dk == "pname":
                    return (value, "literal", self.pname(dt), None)
                raise TurtleError("bad datatype")
            return (value, "literal", XSD_STRING, None)
        if kind in ("integer", "decimal", "double"):
            self.take()
            return (text, "literal", XSD + kind, None)
        if kind == "word" and text in ("true", "false"):
            self.take()
            return (text, "literal", XSD + "boolean", None)
        raise TurtleError(f"bad object {text!r}")

    def blank_node_property_list(self) -> tuple:
        self.expect("[")
        node = ("bnode", self.fresh())
        if self.peek()[1] != "]":
            self.predicate_object_list(node)
        self.expect("]")
        return node

    def collection(self) -> tuple:
        # called after '(' has been consumed
        items = []
        while self.peek()[1] != ")":
            if self.peek()[0] == "eof":
                raise TurtleError("unterminated collection")
            items.append(self.object())
        self.take()
        if not items:
            return ("iri", RDF_NIL)
        head = ("bnode", self.fresh())
        node = head
        for idx, item in enumerate(items):
            self.emit(node, RDF_FIRST, item)
            if idx == len(items) - 1:
                self.emit(node, RDF_REST, (RDF_NIL, "iri", None, None))
            else:
                nxt = ("bnode", self.fresh())
                self.emit(node, RDF_REST, (nxt[1], "bnode", None, None))
                node = nxt
        return head


def parse_turtle(text: str) -> list[tuple[str, str, str, str, str | None, str | None]]:
    """Distinct ``(s, p, o, o_kind, o_datatype, o_lang)`` triples of one document."""
    parser = _Parser(text)
    parser.document()
    return sorted(parser.triples, key=lambda t: tuple("" if x is None else x for x in t))
