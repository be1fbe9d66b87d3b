"""Small edge-case input tables. All data is synthetic, including the malformed pages and files."""

import math
import random
from datetime import UTC, datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

HEADING_TAG = '<h1 class="ssrcss-pbttu9-Heading">'
LIST_TAG = '<ul class="x ssrcss-1ynsflq-UnorderedList">'
LINK_TAG = '<a class="ssrcss-jx182a-InlineLink">'

SAMPLE_RECIPES = [
    (0, "Lentil stew", "lentils, onion, garlic", "Main", "Indian", 4.5, 10, 40),
    (1, "Broken row", None, "Main", "Thai", 3.0, 7, 10),
    (2, "Lentil soup ", "lentils, onion, stock", "Starter", "Indian", 4.2, 5, 30),
    (3, "Lentil stew", "lentils, garlic, tomato", "Main", "Greek", 3.5, 6, 50),
    (4, "Tomato pasta", "pasta, tomato, garlic", "Main", "Italian", 4.0, 101, 20),
    (5, "Plain scone", "flour, butter", "Cake", "British", 5.0, 0, 25),
]

_FOODS = "onion garlic tomato rice leek crème purée 5½oz 豆腐 salt butter flour egg_white".split()


def timestamp_at(hours):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def rating_block(score, count):
    return f'<div data-testid="recipe-rating"><span>{score}</span><span>|</span><span>{count}</span></div>'


def json_ld(content):
    return f'<script type="application/ld+json">{content}</script>'


def _random_fields(rng):
    return (
        f"{rng.choice(_FOODS).title()} {rng.choice(['pie', 'soup', 'bake'])}",
        ", ".join(rng.choices(_FOODS, k=rng.randint(1, 6))),
        rng.choice(["Main", "main", "Main ", "Starter"]),
        rng.choice(["Greek", "Indian", "Thai"]),
        rng.choice([1.0, 3.25, 4.0, 4.2, 4.5, 4.75, 4.9, 5.0]),
        rng.choice([1, 5, 6, 10, 20, 21, 50, 100, 101, 800]),
        rng.randint(0, 120),
    )


def _recipes(rng):
    edge_cases = [
        (-7, "", "", "", "", 0.0, -1, 0),
        (10, f"\tPadded{NBSP}", "the, and, of", "Main", "Greek", 9.5, 5, 2880),
        (
            11,
            'Say "NA", \\ twice\r\nplease 🍲',
            "onion\nonion,onion",
            "NA",
            "null",
            1 / 3,
            12,
            5,
        ),
        (12, "No rating", "rice, salt", "Main", "Thai", math.nan, 9, 15),
        (13, "Endless", "rice, salt", None, None, math.inf, None, None),
        (14, None, None, None, None, None, None, None),
        (
            15,
            "ÉCLAIR " + "very long " * 12,
            "CRÈME, " * 2000,
            "Cake",
            "French",
            4.25,
            100,
            90,
        ),
        (2**62, "soup a", "leek", "Starter", "Greek", 4.6, 7, 10),
        (16, "soup b", "leek, leek", "Starter", "Greek", 4.6, 7, 10),
    ]
    duplicates = [
        (100 + n, "Copied pie", "rice, leek, salt", "Main", "Greek", 4.4, 8, 45)
        for n in range(35)
    ]
    return (
        SAMPLE_RECIPES
        + edge_cases
        + duplicates
        + [(200 + 3 * n, *_random_fields(rng)) for n in range(55)]
    )


def _generate_revisions(rng):
    tombstone = (True, *[None] * 7)
    stew_update = (
        False,
        "Lentil stew",
        "lentils, saffron",
        "Main",
        "Persian",
        4.9,
        30,
        35,
    )
    edge_cases = [
        (1, 0, timestamp_at(50), timestamp_at(51), *tombstone),
        (2, 0, timestamp_at(10), timestamp_at(99), *stew_update),
        (3, 2, timestamp_at(1), timestamp_at(1), *tombstone),
        (4, 2, timestamp_at(60), timestamp_at(60), *stew_update),
        (6, 3, timestamp_at(20), timestamp_at(20), *stew_update),
        (5, 3, timestamp_at(20), timestamp_at(90), *tombstone),
        (7, 9000, timestamp_at(5), timestamp_at(5), *tombstone),
        (
            8,
            9001,
            timestamp_at(5),
            timestamp_at(5),
            False,
            "Unheard of",
            "zzz",
            "New",
            "New",
            3.0,
            5,
            5,
        ),
        (
            9,
            9002,
            timestamp_at(5),
            timestamp_at(5),
            False,
            "Copied pie",
            "rice, leek, salt",
            "Main",
            "Greek",
            4.4,
            8,
            45,
        ),
        (
            10,
            4,
            timestamp_at(5),
            timestamp_at(40),
            False,
            "Tomato pasta",
            "pasta",
            "Main",
            "Italian",
            math.nan,
            5,
            5,
        ),
        (
            11,
            100,
            timestamp_at(2),
            timestamp_at(2),
            False,
            "Copied pie",
            "rice",
            "Main",
            "Greek",
            1e15,
            8,
            45,
        ),
        (12, 100, timestamp_at(80), timestamp_at(80), *tombstone),
    ]
    timestamps = [
        (timestamp_at(rng.randint(0, 50)), timestamp_at(rng.randint(0, 99)))
        for _ in range(30)
    ]
    recipe_ids = [200, 203, 9003, 9004]
    random_updates = [
        (20 + n, rng.choice(recipe_ids), *t, False, *_random_fields(rng))
        for n, t in enumerate(timestamps)
    ]
    return edge_cases + random_updates + edge_cases[:4]


def _generate_page_bodies():
    categories = [
        '{"@graph": [{}, 3, {"recipeCategory": " Soup"}], "recipeCategory": "Cake"}',
        '{"@graph": [{"recipeCategory": null}], "recipeCategory": "Cake"}',
        '{"@graph": {"about": {"name": "Bread"}}, "recipeCategory": ["Soup", "Lunch"]}',
        '{"@graph": [{"about": {"name": ["Bread"]}}]}',
        '{"@graph": [{"about": "name"}]}',
        '{"@graph": [[]]}',
        '{"@graph": null}',
        '{"@graph": []}',
        '{"recipeCategory": []}',
        '{"recipeCategory": ["a", null]}',
        '{"recipeCategory": ["a", 1]}',
        '{"recipeCategory": "[\\"a\\"]"}',
        '{"recipeCategory": 7}',
        '{"RecipeCategory": "Case"}',
        '{"recipeCategory": "Soup"} trailing',
        '{"recipeCategory": "Soup"}, {}',
        '{"recipeCategory": "Soup"}]',
        *("{}", "[]", "null", '"{text"', "{oops", " ", ""),
    ]
    ratings = [
        ("4.5 stars", "1,234 ratings"),
        ("3.5", "0 ratings"),
        ("4,6", "no ratings"),
        ("0.0", "9" * 20),
        ("0.35", "-7"),
        ("0.00025", "5"),
        ("95% liked this", "(6)"),
        ("25000000.1", "12"),
        ("none", ""),
    ]
    durations = [
        "1 hour 15 mins",
        "1 to 2 HOURS",
        "overnight",
        "90min",
        "9" * 18 + " hours",
        "0 mins",
    ]
    markup = [
        "",
        "plain text, 1 < 2",
        f"<!-- {HEADING_TAG}decoy</h1> --><script>'<dd>x</dd>'</script><style>dd{{}}</style>{HEADING_TAG}</h1>",
        f"<H1 CLASS='a ssrcss-pbttu9-Heading'>{NBSP}Fish &amp; <!-- c --> chips <br> &lt;3 a < b </H1 >",
        '<h1 class="ssrcss-pbttu9-Heading2">no</h1><h1 class=ssrcss-pbttu9-heading>no</h1>',
        '<img class="ssrcss-11yxrdo-Image"><img class="ssrcss-11yxrdo-Image" src="later.jpg">',
        '<img alt="a > b" class=ssrcss-11yxrdo-Image SRC="a.jpg?w=1&amp;h=2"/>',
        f"{LIST_TAG}<li>2 <a>leek</a> tops</li><li></li><li>open<li>inner<ul><li>deep</ul></ul><li>outside</li>",
        f'<div>{LIST_TAG}<li>say "hi",\r\nbye</div><li>after the ancestor closed</li>{LIST_TAG}<li>cut off',
        f"{LINK_TAG}Vegan</a><dd></p>{LINK_TAG}Vegan option</a>{LINK_TAG}</a>{LINK_TAG}Vegetarian</a>{LINK_TAG}vegan</a></dd>",
        '<div class="ssrcss-1if1xbo-TagList"><div>Thai</div><script>no</script> food</div> not this',
        '<div data-testid="recipe-rating"><p><span><span>1</span>2</span><span></span></p><span>3</span></div>',
        '<script type="text/plain">{}</script><SCRIPT TYPE="application/ld+json">{"recipeCategory": "<b>&amp;"}',
    ]
    tags = f"<dd>{LINK_TAG}Vegan</a>{LINK_TAG}Vegan</a>{LINK_TAG}</a></dd>"
    return [
        *markup,
        *map(json_ld, categories),
        *(
            f"{HEADING_TAG}Dish {len(count)}</h1>{rating_block(score, count)}{tags}"
            for score, count in ratings
        ),
        *(f"<dl><dd>{duration}</dd><dd>2 hours</dd></dl>" for duration in durations),
    ]


def _generate_fetches(rng):
    hot_url = "HTTPS://Hot.Example?page=1"
    single_fetches = [
        (f"https://a.example/{n}", timestamp_at(n), timestamp_at(n), 200, None, body)
        for n, body in enumerate(_generate_page_bodies())
    ]
    repeated_fetches = [
        (
            hot_url,
            timestamp_at(rng.randint(0, 9)),
            timestamp_at(rng.randint(0, 99)),
            200,
            None,
            rating_block(rng.randint(3, 4), n // 9),
        )
        for n in range(30)
    ]
    edge_cases = [
        (
            hot_url,
            timestamp_at(70),
            timestamp_at(70),
            503,
            None,
            f"{HEADING_TAG}Error</h1>",
        ),
        ("https://down.example/", timestamp_at(1), timestamp_at(1), 404, None, ""),
        (
            "https://down.example/",
            timestamp_at(1),
            timestamp_at(90),
            None,
            "timeout",
            None,
        ),
        (
            "https://hollow.example/",
            timestamp_at(23.99),
            timestamp_at(30),
            204,
            None,
            None,
        ),
        (
            "/relative",
            timestamp_at(24),
            timestamp_at(24),
            399,
            None,
            f"{HEADING_TAG}Moved",
        ),
    ]
    return [
        (page_id, *fetch)
        for page_id, fetch in enumerate(single_fetches + repeated_fetches + edge_cases)
    ]


def _files(rng):
    header = "title,ingredients,category,cuisine,rating_avg,rating_val,total_time"
    numeric_cases = [
        "4.5,12.0,1.2e1",
        '"4,5",40 mins,1.5',
        " 4. , +7 ,-0.0",
        "inf,1e30,0x10",
        "1e999,9223372036854775808,1d",
    ]
    valid_rows = "\n".join(
        '{},"{}",{},{},{},{},{}'.format(*_random_fields(rng)) for _ in range(60)
    )
    csv_texts = [
        "",
        f"\n\r\n{header}\n",
        f'{BOM}"",{header}\r\n0,Lentil stew,"a ""b"",\r\n\r\nc",NA,"N/A",4.5,5,10\r\n\r\n1,short\r\n""\r\n',
        "Unnamed: 0,rating_val,title,title,extra\n0,3, padded ,second,x\n1,,None,,\n2,1,a,b,c,too long",
        header
        + "".join(
            f"\nTomato pasta,pasta,Main,Italian,{values}" for values in numeric_cases
        ),
        f"{header}\n{valid_rows}\n"
        + 'Copied pie,"rice, leek",Main,Greek,4.4,8,45\n' * 30,
        "title\n \n" + "x" * 50_000,
        BOM,
    ]
    return [
        (40 - 7 * n, f"delivery-{n}.csv", timestamp_at(rng.randint(0, 99)), text)
        for n, text in enumerate(csv_texts)
    ]


def _generate_impressions(rng):
    lists = [
        ("alike", f"u{n}", ["Copied pie", "Lentil stew", "soup a"]) for n in range(7)
    ]
    lists += [("apart", f"u{n}", [f"Retired {n}", None]) for n in range(3)]
    lists += [("lonely", "u0", ["", "soup a", "soup a"]), ("silent", "u0", [None])]
    lists += [
        ("mixed", f"u{rng.choice([0, 0, 0, 1, 2, 3, 4])}", rng.choices(_FOODS, k=4))
        for _ in range(15)
    ]
    impressions = [
        (
            list_id,
            user,
            recommender,
            rank,
            title,
            timestamp_at(7 * list_id),
            timestamp_at(37 * list_id % 100),
        )
        for list_id, (recommender, user, titles) in enumerate(lists)
        for rank, title in enumerate(titles, 1)
    ]
    return impressions + impressions[:5]


def tables():
    rng = random.Random(7)
    query_titles = [
        "Copied pie",
        "Copied pie",
        "copied PIE",
        "Copeid pie",
        "Lentil soup",
        "LENTIL STEW",
        "Lentil stew",
    ]
    query_titles += [
        "soup x",
        "Padded",
        "éclair " + "very long " * 12,
        "Endless",
        "Broken row",
    ]
    query_titles += ["zzz", "rice " * 200, "", None]
    users = [(f"user{n}", title) for n, title in enumerate(query_titles)]
    requests = [
        (
            n,
            None if n % 3 else "user1",
            title,
            timestamp_at(n),
            timestamp_at(41 * n % 100),
        )
        for n, title in enumerate(query_titles * 2)
    ]
    fetches = _generate_fetches(rng)
    urls = [fetch[1] for fetch in fetches[3:]] + [
        None,
        "https://a.example/3/",
        "https://never.example/",
    ]
    vectors = [[rng.gauss(5, scale) for scale in (3, 2, 0.5, 0.1)] for _ in range(40)]
    vectors += [
        None,
        [],
        [1.0],
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf] * 4,
        vectors[0],
    ]
    generic_pages = [
        None,
        "",
        "<nav><a>none</a><a href=/b><ul><li>a<li>b</ul></nav><div class='ads ad'>Buy<h1>Big",
    ]
    return {
        "recipes": _recipes(rng),
        "recipe_revisions": _generate_revisions(rng),
        "recipe_files": _files(rng),
        "recipe_pages": fetches,
        "crawl_urls": list(enumerate(urls)),
        "user_likes": users + [(f"fan{n}", "Copied pie") for n in range(8)],
        "test_users": users,
        "title_requests": requests + requests[:3],
        "shown_lists": _generate_impressions(rng),
        "stop_words": [("the",), ("and",), ("of",), ("very",)],
        "pages": [
            (n, None, html)
            for n, html in enumerate(generic_pages + _generate_page_bodies())
        ],
        "embeddings": list(enumerate(vectors)),
    }
