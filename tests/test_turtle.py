"""The Turtle reader: full syntax coverage on a small document, set semantics,
and whole-file rejection of malformed text."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sylva.sources.turtle import TurtleError, parse_turtle

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

DOC = '''
@prefix ex: <http://ex.org/> .
@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .
PREFIX dc: <http://purl.org/dc/elements/1.1/>
@base <http://base.org/a/> .
ex:s a ex:T ; ex:p "v"@EN-gb , "w" ; ex:n 12, -3.5, 1e3, true ;
  ex:d "2021"^^xsd:gYear ; ex:q <rel> ; ex:b [ ex:k "x" ] ; ex:l ( 1 ex:z ) ; ex:e () .
_:x dc:title _:y . _:y ex:p """long
"string" \\u00e9""" .
ex:s ex:p "w" .  # a repeated triple
'''


def test_reads_every_construct():
    triples = set(parse_turtle(DOC))
    s = "http://ex.org/s"
    expected_plain = {
        (s, RDF + "type", "http://ex.org/T", "iri", None, None),
        (s, "http://ex.org/p", "v", "literal", RDF + "langString", "en-gb"),
        (s, "http://ex.org/p", "w", "literal", XSD + "string", None),
        (s, "http://ex.org/n", "12", "literal", XSD + "integer", None),
        (s, "http://ex.org/n", "-3.5", "literal", XSD + "decimal", None),
        (s, "http://ex.org/n", "1e3", "literal", XSD + "double", None),
        (s, "http://ex.org/n", "true", "literal", XSD + "boolean", None),
        (s, "http://ex.org/d", "2021", "literal", XSD + "gYear", None),
        (s, "http://ex.org/q", "http://base.org/a/rel", "iri", None, None),
        (s, "http://ex.org/e", RDF + "nil", "iri", None, None),
    }
    assert expected_plain <= triples
    # a blank node property list, a two-item collection and two labelled blank nodes
    bnodes = {t[0] for t in triples if t[0].startswith("_:")}
    assert len(bnodes) == 5
    long_strings = [t for t in triples if t[2].startswith("long")]
    assert long_strings[0][2] == 'long\n"string" é'
    assert long_strings[0][1] == "http://ex.org/p"
    firsts = sorted(t[2] for t in triples if t[1] == RDF + "first")
    assert firsts == ["1", "http://ex.org/z"]


def test_repeated_triples_count_once():
    triples = parse_turtle(DOC)
    assert len(triples) == len(set(triples))
    assert sum(1 for t in triples if t[2] == "w") == 1


def test_empty_document_has_no_triples():
    assert parse_turtle("") == []
    assert parse_turtle("# only a comment\n") == []


@pytest.mark.parametrize("text", [
    "<http://e/s> <http://e/p> .",
    '@prefix ex: <http://e/> . ex:s ex:p "unterminated',
    "foo:s foo:p foo:o .",
    '<http://e/s> <http://e/p> "bad escape \\q" .',
    "<http://e/s> <http://e/p> ( <http://e/o>",
])
def test_malformed_text_is_rejected_whole(text):
    with pytest.raises(TurtleError):
        parse_turtle(text)


def _escape(text: str) -> str:
    out = []
    for ch in text:
        if ch in '\\"':
            out.append("\\" + ch)
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return "".join(out)


def _serialise(triples) -> str:
    """Write triples in the simplest Turtle form: one full statement per line."""
    lines = ["@prefix ex: <http://ex.org/> ."]
    for s, p, o, kind, lang in triples:
        if kind == "iri":
            obj = f"<{o}>"
        elif lang:
            obj = f'"{_escape(o)}"@{lang}'
        else:
            obj = f'"{_escape(o)}"'
        lines.append(f"ex:{s} ex:{p} {obj} .")
    return "\n".join(lines) + "\n"


names = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789_", min_size=1, max_size=6).filter(
    lambda x: not x[0].isdigit())
objects = st.one_of(
    st.tuples(st.just("iri"), names.map(lambda n: "http://ex.org/o/" + n), st.none()),
    st.tuples(st.just("literal"), st.text(max_size=20), st.none()),
    st.tuples(st.just("literal"), st.text(max_size=10), st.sampled_from(["en", "de", "pt-br"])),
)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(names, names, objects), max_size=12))
def test_round_trip_of_generated_triples(rows):
    triples = [(s, p, o, kind, lang) for s, p, (kind, o, lang) in rows
               if not any(0xD800 <= ord(c) <= 0xDFFF for c in o)]
    parsed = set(parse_turtle(_serialise(triples)))
    expected = set()
    for s, p, o, kind, lang in triples:
        dtype = None if kind == "iri" else (RDF + "langString" if lang else XSD + "string")
        expected.add(("http://ex.org/" + s, "http://ex.org/" + p, o, kind, dtype, lang))
    assert parsed == expected


@pytest.mark.parametrize("base, relative, full", [
    ("ex://h/d/", "x", "ex://h/d/x"), ("http://a/b/c/d;p?q", "../g", "http://a/b/g"), ("http://a/b/c/d;p?q", "?y", "http://a/b/c/d;p?y"),
    ("http://a/b/c/d;p?q", "", "http://a/b/c/d;p?q"), ("http://a/b/c/d;p?q", "../../../g", "http://a/g"),
    ("http://a/b/c/d;p?q", "./", "http://a/b/c/"), ("http://a/b/c/d;p?q", "//g", "http://g"), ("http://a", "x", "http://a/x"),
    ("http://a/b/c/d;p?q", "#s", "http://a/b/c/d;p?q#s")])
def test_relative_iris_resolve_under_any_base(base, relative, full):
    assert {t[0] for t in parse_turtle(f"@base <{base}> . <{relative}> a <ex:c> .")} == {full}


def test_odd_files_are_rejected_quickly():
    for text in ("[] .", "<" + "a" * 200_000, "@base <http://a/> . <x> a"):
        with pytest.raises(TurtleError):
            parse_turtle(text)
    assert parse_turtle("@base <http://a/> . <//[x> a <c> .")
