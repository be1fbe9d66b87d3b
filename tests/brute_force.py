"""Brute-force reference implementations of the jobs, in plain Python and dense NumPy."""

import csv
import io
import json
import math
import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, Context, Decimal
from difflib import SequenceMatcher
from functools import cache
from html.parser import HTMLParser
from itertools import permutations

import numpy as np
import regex

FIELDS = (
    "title",
    "ingredients",
    "category",
    "cuisine",
    "rating_avg",
    "rating_val",
    "total_time",
)
NULL_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def is_present(value):
    return value is not None and not (
        isinstance(value, float) and not math.isfinite(value)
    )


def filter_complete_recipes(recipes, fields=FIELDS):
    complete_recipes = [
        recipe for recipe in recipes if all(is_present(recipe[name]) for name in fields)
    ]
    return sorted(complete_recipes, key=lambda recipe: recipe["id"])


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def find(self, tag, css_class=None):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * child.is_a(tag, css_class) + child.find(
                    tag, css_class
                )
        return matches

    def is_a(self, tag, css_class=None):
        return self.tag == tag and css_class in [
            None,
            *self.attributes.get("class", "").split(),
        ]

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def is_inside(self, tag, css_class=None):
        return any(ancestor.is_a(tag, css_class) for ancestor in self.ancestors())

    def text(self):
        parts = [] if self.tag in ("script", "style") else self.children
        return "".join(
            part.strip() if isinstance(part, str) else part.text() for part in parts
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        self.open.children.append(
            Element(tag, {name: value or "" for name, value in attrs}, self.open)
        )
        if tag not in ("img", "br", "meta", "link", "hr", "input"):
            self.open = self.open.children[-1]

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.handle_comment("")
        self.open = next(
            (e.parent for e in [self.open, *self.open.ancestors()] if e.tag == tag),
            self.open,
        )

    def handle_comment(self, data):
        self.open.children.append(Element("!", {}, self.open))

    def handle_data(self, data):
        children = self.open.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed((html or "") + "</script>")
    builder.close()
    return builder.root


def first_text(elements):
    return elements[0].text() if elements else None


def _extract_category(scripts):
    if not scripts:
        return None, "absent"
    source = "".join(child for child in scripts[0].children if isinstance(child, str))
    try:
        document = json.loads(source) if source else None
    except ValueError:
        return None, "invalid_json"
    if not isinstance(document, dict):
        return None, "parse_error"
    graph = document.get("@graph", [{}])
    nodes = [*(graph if isinstance(graph, list) else []), document]
    values = [
        node["recipeCategory"]
        for node in nodes
        if isinstance(node, dict) and "recipeCategory" in node
    ]
    match values or graph:
        case [value, *_] if values:
            pass
        case [{"about": {"name": value}}, *_]:
            pass
        case [dict(), *_]:
            return None, "absent"
        case _:
            return None, "parse_error"
    parts = value if isinstance(value, list) else [value]
    return (
        (", ".join(parts), "found")
        if all(isinstance(part, str) for part in parts)
        else (None, "parse_error")
    )


def extract_page_fields(html):
    page = parse_html(html)
    items = [
        li.text()
        for li in page.find("li")
        if li.is_inside("ul", "ssrcss-1ynsflq-UnorderedList")
    ]
    tags = [
        a.text()
        for a in page.find("a", "ssrcss-jx182a-InlineLink")
        if a.is_inside("dd")
    ]
    rating_blocks = {
        div
        for div in page.find("div")
        if div.attributes.get("data-testid") == "recipe-rating"
    }
    spans = [
        span for span in page.find("span") if rating_blocks & set(span.ancestors())
    ]
    positions = [
        [c for c in span.parent.children if getattr(c, "tag", "") == "span"].index(span)
        for span in spans
    ]
    score, count = (
        first_text([s for s, position in zip(spans, positions) if position == n]) or ""
        for n in (0, 2)
    )
    stars = Decimal((re.findall(r"[0-9]+(?:\.[0-9]+)?", score) or [0])[0])
    digits = re.sub("[^0-9]", "", count)
    images = page.find("img", "ssrcss-11yxrdo-Image")
    category, status = _extract_category(
        [
            s
            for s in page.find("script")
            if s.attributes.get("type") == "application/ld+json"
        ]
    )
    return {
        "title": first_text(page.find("h1", "ssrcss-pbttu9-Heading")),
        "total_time": first_text(page.find("dd")),
        "cuisine": first_text(page.find("div", "ssrcss-1if1xbo-TagList")),
        "image": images[0].attributes.get("src") if images else None,
        "items": items,
        "ingredients": ", ".join(items) if items else None,
        "tags": tags,
        "n_tags": len(tags),
        "diet": ", ".join(tags) if tags else None,
        "vegan": "Vegan" in tags,
        "vegetarian": "Vegetarian" in tags,
        "stars": float(stars) or None,
        "rating_val": float(Context(1, ROUND_HALF_EVEN).plus(stars)) or None,
        "rating_count": int(digits) if digits and int(digits) < 2**63 else None,
        "category": category,
        "category_status": status,
    }


@cache
def good_pages(tables):
    """Return successful fetches with their extracted fields, oldest first."""
    fetches = sorted(
        tables.rows("recipe_pages"),
        key=lambda fetch: (fetch["fetched_at"], fetch["page_id"]),
    )
    successful = [
        f
        for f in fetches
        if f["http_status"] is not None
        and f["http_status"] < 400
        and f["html"] is not None
    ]
    return [fetch | extract_page_fields(fetch["html"]) for fetch in successful]


def split_csv(text):
    """Parse CSV text into its header, accepted records and records rejected for a wrong field count."""
    csv.field_size_limit(2**30)
    records = [
        record
        for record in csv.reader(
            io.StringIO(text.encode().decode("utf-8-sig"), newline="")
        )
        if record
    ]
    header, *records = records or [[]]
    return (
        header,
        [r for r in records if len(r) == len(header)],
        [r for r in records if len(r) != len(header)],
    )


def parse_csv_value(name, text):
    if text in NULL_TOKENS or name not in FIELDS[4:]:
        return None if text in NULL_TOKENS else text
    if not NUMBER_PATTERN.fullmatch(text) or not math.isfinite(float(text)):
        return None
    number = Decimal(text)
    if name == "rating_avg":
        return float(number)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def csv_fields(header, record):
    return {
        name: record[header.index(name)] if name in header else "" for name in FIELDS
    }


@cache
def delivered_recipes(tables):
    recipes = []
    for file in sorted(tables.rows("recipe_files"), key=lambda file: file["file_id"]):
        header, accepted, _ = split_csv(file["csv_text"])
        for record in accepted:
            fields = csv_fields(header, record)
            recipes.append(
                {"id": len(recipes)}
                | {name: parse_csv_value(name, text) for name, text in fields.items()}
            )
    return recipes


def apply_revisions(tables):
    recipes = {recipe["id"]: recipe for recipe in tables.rows("recipes")}
    for revision in sorted(
        tables.rows("recipe_revisions"),
        key=lambda r: (r["revised_at"], r["revision_id"]),
    ):
        recipes[revision["id"]] = revision
    return [recipe for recipe in recipes.values() if not recipe.get("is_deleted")]


def closest_title(query, titles):
    """Return the best fuzzy match as (ratio, title), or None if no title reaches the cutoff."""
    matcher = SequenceMatcher(None, "", query or "", autojunk=False)
    candidates = []
    for title in titles if query else ():
        matcher.set_seq1(title)
        if (
            matcher.real_quick_ratio() >= 0.6
            and matcher.quick_ratio() >= 0.6
            and matcher.ratio() >= 0.6
        ):
            candidates.append((matcher.ratio(), title))
    return max(candidates, default=None)


def _count_matrix(texts, stop_words):
    term_counts = [
        Counter(regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())) for text in texts
    ]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    terms = [term for term, n in doc_freq.items() if n >= 2 and term not in stop_words]
    return np.array(
        [[counts[term] for term in terms] for counts in term_counts], float
    ).reshape(len(texts), len(terms))


def _normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)


class Catalogue:
    """Recipes sorted by ascending id, each with a dense feature vector."""

    def __init__(self, recipes, blocks, fuzzy):
        self.recipes = recipes
        self.blocks = blocks
        self.fuzzy = fuzzy
        self.matrix = np.hstack(list(blocks.values()))
        self.unit = _normalize_rows(self.matrix)
        self.row_of = {recipe["id"]: row for row, recipe in enumerate(recipes)}
        self.first_id = {
            r["title"] if fuzzy else r["title"].lower(): r["id"]
            for r in reversed(recipes)
        }
        self.closest = cache(self._closest)

    @classmethod
    def hybrid(cls, recipes, stop_words):
        recipes = filter_complete_recipes(recipes)
        counts = _count_matrix(
            [recipe["ingredients"] for recipe in recipes], stop_words
        )
        idf = np.log((1 + len(recipes)) / (1 + (counts > 0).sum(axis=0))) + 1
        blocks = {"ingr": _normalize_rows(counts * idf)}
        for block, name in (("cat", "category"), ("cuisine", "cuisine")):
            levels = sorted({recipe[name] for recipe in recipes})
            blocks[block] = np.eye(len(levels))[
                [levels.index(recipe[name]) for recipe in recipes]
            ]
        numeric = np.array(
            [[recipe[name] for name in FIELDS[4:]] for recipe in recipes], float
        ).reshape(-1, 3)
        if recipes:
            numeric = (numeric - numeric.mean(axis=0)) / np.where(
                np.ptp(numeric, axis=0), numeric.std(axis=0), np.inf
            )
        return cls(recipes, blocks | {"num": numeric}, fuzzy=True)

    @classmethod
    def word_counts(cls, recipes, stop_words):
        recipes = filter_complete_recipes(recipes, FIELDS[:2])
        prefixes = dict(
            zip(
                FIELDS, ("title", "ingr", "cat", "cuisine", "rating", "reviews", "time")
            )
        )
        texts = [
            " ".join(
                f"{prefixes[n]}_{recipe[n]}" for n in FIELDS if is_present(recipe[n])
            )
            for recipe in recipes
        ]
        return cls(recipes, {"words": _count_matrix(texts, stop_words)}, fuzzy=False)

    def without(self, excluded_block):
        return Catalogue(
            self.recipes,
            {
                name: block
                for name, block in self.blocks.items()
                if name != excluded_block
            },
            True,
        )

    def _closest(self, query):
        return (
            (1.0, query)
            if query and query in self.first_id
            else closest_title(query, self.first_id)
        )

    def seed(self, query):
        if self.fuzzy:
            return (
                self.first_id[self.closest(query)[1]] if self.closest(query) else None
            )
        return None if query is None else self.first_id.get(query.lower())

    def scores(self, seed_id, metric):
        row = self.row_of[seed_id]
        if metric == "cosine":
            return self.unit @ self.unit[row]
        return np.linalg.norm(self.matrix - self.matrix[row], axis=1)

    def best(self, seed_id, metric="cosine", k=10, among=lambda recipe: True):
        """Return the k nearest recipes, excluding the seed, each with its `rank`, `score` and `seed_id`."""
        scores = self.scores(seed_id, metric)
        neighbours = []
        for row in np.argsort(
            (-scores if metric == "cosine" else scores**2).round(9), kind="stable"
        ):
            if len(neighbours) == k:
                break
            if self.recipes[row]["id"] != seed_id and among(self.recipes[row]):
                rank_fields = {
                    "rank": len(neighbours) + 1,
                    "score": float(scores[row]),
                    "seed_id": seed_id,
                }
                neighbours.append(self.recipes[row] | rank_fields)
        return neighbours

    def lists(self, users, **options):
        seeds = {user["user_id"]: self.seed(user["liked_title"]) for user in users}
        hits_by_seed = {
            seed: self.best(seed, **options) for seed in set(seeds.values()) - {None}
        }
        return [
            hit | {"user_id": user}
            for user, seed in seeds.items()
            for hit in hits_by_seed.get(seed, ())
        ]

    def lists_by_method(self, users):
        knn = [
            hit | {"title": hit["title"].strip()}
            for hit in self.lists(users, metric="euclidean")
        ]
        return {"vector_space": self.lists(users), "knn": knn}


def stop_words(tables):
    return {row["word"] for row in tables.rows("stop_words")}


@cache
def hybrid_catalogue(tables):
    return Catalogue.hybrid(tables.rows("recipes"), stop_words(tables))


def sets_by_user(hits, key="title"):
    user_sets = {}
    for hit in hits:
        user_sets.setdefault(hit["user_id"], set()).add(hit[key])
    return user_sets


def list_metrics(hits, n_recipes):
    """Return user count, title count, coverage and personalization, comparing every pair of users."""
    title_sets = list(sets_by_user(hits).values())
    similarities = [
        len(a & b) / math.sqrt(len(a) * len(b)) for a, b in permutations(title_sets, 2)
    ]
    n_titles = len(set().union(*title_sets))
    personalization = (
        1 - math.fsum(similarities) / len(similarities) if similarities else 1.0
    )
    return (
        len(title_sets),
        n_titles,
        n_titles / n_recipes if n_recipes else None,
        personalization,
    )


def evaluation(catalogue, users):
    rows = []
    for method, hits in catalogue.lists_by_method(users).items():
        n_users, *metrics = list_metrics(hits, len(catalogue.recipes))
        rows.append((method, n_users, len(users) - n_users, *metrics))
    return rows


def select_columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]
