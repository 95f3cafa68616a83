"""Quotation linking: fixed examples of every way to quote, and the rule stated plainly. All mail is made up."""

import random
import re
from collections import defaultdict

from skywatch.llm import quotations

SCHEMA = "message long, role string, text string, conversation string, depth int"       # two names used inside
MAIL = [
    (30, "a", "Hello there\nIs lunch on?"),
    (10, "b", "Hi!\n> Hello there\n> Is lunch on?\nYes"),                    # whole quote in two parts
    (20, "a", "> yes \nGood"),                                                # one line, other case and space
    (40, "b", "> Good\n> > Hi!\n> > Yes\nFine\n>> >Hello there"),            # with what was quoted before: 42 is meant
    (41, "c", "Good"), (42, "c", "> Hi!\n> Yes\nGood"),                       # more who say "Good"
    (50, "b", "> Nobody said this\nOh"), (60, None, None), (61, "a", ""), (70, "a", "> Me\nMe"),
]


def test_every_way_to_quote_is_linked(spark):
    rows = [(*m, "x", 1) for m in MAIL] + [(None, "a", "> Good", "x", 1), (30, "a", "Hello there\nIs lunch on?", "y", 2)]
    messages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.message: r for r in quotations.reply_ordered(messages).collect()}
    assert len(found) == len(MAIL)
    assert {m: r.reply_to for m, r in found.items() if r.reply_to} == {10: 30, 20: 10, 40: 42, 42: 10}
    assert [(found[m].conversation, found[m].depth, found[m].position) for m in (30, 10, 20, 42, 40)] == [
        (30, 0, 0), (30, 1, 1), (30, 2, 2), (30, 2, 3), (30, 3, 4)]
    assert found[10].text == "Hi!\nYes" and found[40].text == "Fine" and found[60].text == ""
    assert quotations.reply_ordered(messages.where("false")).count() == 0


def plain_links(mail):
    """The docstring's rule, message by message."""
    def lines(text, level):
        split = [re.match(r"((?:>[ \t]?)*)(.*)", line).groups() for line in (text or "").split("\n")]
        words = (" ".join(rest.lower().split()) for marks, rest in split if marks.count(">") == level)
        return [w for w in words if w]

    said = {m: [lines(t, i) for i in range(3)] for m, _, t in mail}
    speakers = defaultdict(set)
    for m, (own, _, _) in said.items():
        for line in own:
            speakers[line].add(m)
    links = {}
    for m, (_, quoted, deeper) in said.items():
        known = [(len(speakers[q]), i, q) for i, q in enumerate(quoted) if speakers[q]]
        line = min(known)[2] if known else None
        rules = [lambda o: said[o][:2] == [quoted, deeper], lambda o: said[o][0] == quoted,
                 lambda o: line in said[o][0] and said[o][1] == deeper, lambda o: line in said[o][0]]
        for rule in rules if quoted else []:
            fitting = [o for o in said if rule(o)]
            others = [o for o in (min(fitting), max(fitting)) if o != m] if fitting else []
            if others:
                links[m] = others[0]
                break
    return links


def test_links_follow_the_rule(spark):
    draw = random.Random(8)
    phrases = ["yes", "No way", "maybe so", "thanks", "see you", "at noon?", ""]
    mail = []
    for number in draw.sample(range(-500, 500), 300):
        text = [draw.choice(phrases) for _ in range(draw.randint(1, 3))]
        if mail and draw.random() < 0.8:
            quote = [f"> {line}" for line in draw.choice(mail)[2].split("\n")]
            quote = quote if draw.random() < 0.5 else draw.sample(quote, 1)
            text = quote + text if draw.random() < 0.5 else quote[:1] + text + quote[1:]
        mail.append((number, "user", "\n".join(text)))
    found = quotations.link_replies(spark.createDataFrame(mail, "message long, role string, text string")).collect()
    assert {r.message: r.reply_to for r in found if r.reply_to is not None} == plain_links(mail)
