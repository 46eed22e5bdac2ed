"""Licence notices planted in made-up texts."""

import random

import pytest

from climstar.llm.licences import NOTICES, Scanner, band_count, find_notices

TERMS = ("This program is free software: you can redistribute it and/or modify it under the"
         " terms of the GNU {} Public License as published by the Free Software Foundation")


@pytest.fixture(scope="module")
def scanner():
    return Scanner(NOTICES, 5, 0.8, 0.999)


def test_planted_notices_are_found_where_they_stand(spark):
    rng = random.Random(9)
    rows, expected = [], set()
    for i in range(300):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(0, 300))]
        if i % 3:
            name, notice = NOTICES[i % len(NOTICES)]
            at = rng.randint(0, len(words))
            before = " ".join(words[:at]) + "\n"
            rows.append((i, before + notice.upper() + ".\n" + " ".join(words[at:]), 0))
            expected.add((i, name, len(before), len(before) + len(notice)))
        else:
            rows.append((i, " ".join(words), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = find_notices(docs).collect()
    assert {(r.doc_id, r.licence, r.start, r.end) for r in found} == expected
    assert all(r.containment == 1 for r in found)


def test_most_of_a_notice_is_enough():
    scanner = Scanner(NOTICES, 5, 0.8, 0.999)
    notice = dict(NOTICES)["BSD"].split()
    assert scanner.scan("x " * 50 + " ".join(notice[:-2]) + " y" * 50)[0][0] == "BSD"
    assert scanner.scan("x " * 50 + " ".join(notice[:11]) + " y" * 50) == []
    assert (1 - 0.35) ** band_count(0.35, 0.999) <= 0.001


def test_notices_shorter_than_a_shingle_are_found():
    scanner = Scanner([*NOTICES, ("X", "Free")], 5, 0.8, 0.999)
    assert scanner.scan("All rights reserved.") == [("All-Rights-Reserved", 0, 19, 1.0)]
    text = "x " * 50 + "ALL RIGHTS\nreserved. All rights are free"
    assert scanner.scan(text) == [("All-Rights-Reserved", 100, 119, 1.0),
                                  ("X", len(text) - 4, len(text), 1.0)]


@pytest.mark.parametrize("licence, text", [
    *NOTICES,
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", f"{TERMS.format('General')}; either version 2 of the License, or later"),
    ("AGPL-3.0", f"{TERMS.format('Affero General')}, either version 3 of the License"),
    ("LGPL-3.0", f"{TERMS.format('Lesser General')}, either version 3 of the License"),
    ("LGPL-2.1", f"{TERMS.format('Lesser General')}; either version 2.1 of the License"),
    ("GPL", "This work is licensed under the GNU General Public License, version 9"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public"
     " License, v. 2.0. If a copy of the MPL was not distributed with this file")])
def test_each_licence_is_told_from_its_relatives(scanner, licence, text):
    assert [row[0] for row in scanner.scan(f"{'x ' * 40}{text}. {'y ' * 40}")] == [licence]


@pytest.mark.parametrize("licence, notice", NOTICES)
def test_notices_back_to_back_are_listed_one_by_one(scanner, licence, notice):
    text = f"x y {notice}. {notice}.\n{notice}"
    starts = [4 + k * (len(notice) + 2) for k in range(3)]
    assert scanner.scan(text) == [(licence, at, at + len(notice), 1.0) for at in starts]


def test_a_notice_without_its_first_words_ends_where_the_next_starts(scanner):
    notice = dict(NOTICES)["BSD"]
    cut = notice.split(" ", 2)[2]
    assert [row[1:3] for row in scanner.scan(f"{cut} {notice}")] == [
        (0, len(cut)), (len(cut) + 1, len(cut) + 1 + len(notice))]


def test_a_notice_that_repeats_words_is_one_notice():
    notice = "a b c d e f g h a b c d e i j k"
    assert Scanner([("X", notice)], 5, 0.8, 0.999).scan(f"y {notice} z") == [
        ("X", 2, 2 + len(notice), 1.0)]


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (None, "Released under the MIT License"),
         (3, "Released under the MIT License " * 2), (4, "x " * 200_000)],
        "doc_id long, text string")
    assert [(r.doc_id, r.licence) for r in find_notices(docs).orderBy("start").collect()] \
        .count((3, "MIT")) == 2
    assert find_notices(docs).count() == 3
    assert find_notices(docs.limit(0)).count() == 0
