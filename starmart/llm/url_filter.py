"""Judge web addresses: explicit rules first, then a classifier over segmented names.

Host names run words together ("bestpokernews"). A unigram model with Viterbi search
splits them into the most probable words, and multinomial naive Bayes over the words of
host and path decides whether an address that no rule covers is blocked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 24
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Names of sites to keep out and of ordinary sites, made up to train the classifier.
BLOCKED_NAMES = """
casino-bonus online-casino casino-royal vegas-casino casino-spins live-casino casino-jackpot mobile-casino
best-slots online-slots slots-bonus vegas-slots slots-jackpot slot-machines poker-room online-poker poker-bonus
poker-chips texas-holdem-poker live-poker roulette-win online-roulette roulette-bonus blackjack-win live-blackjack
lucky-jackpot mega-jackpot jackpot-win bingo-bonus online-bingo bingo-jackpot sports-betting online-betting
betting-odds betting-tips football-betting horse-betting sports-bets bets-today bets-bonus gambling-bonus
online-gambling gambling-odds lottery-win lottery-jackpot lotto-win sportsbook-odds bookmaker-bonus bookie-odds
pills-online diet-pills buy-pills sleeping-pills pharmacy-discount online-pharmacy cheap-pharmacy pharmacy-pills
buy-viagra cheap-viagra viagra-pills viagra-cialis buy-cialis cialis-discount buy-steroids steroids-online
cheap-meds meds-discount meds-online buy-xanax xanax-pills tramadol-online buy-tramadol no-prescription-meds
miracle-diet miracle-cure miracle-pills weight-loss-miracle slimming-pills keto-pills fat-burner-pills
replica-watches replica-bags replica-shoes fake-watches fake-rolex replica-rolex cheap-replica counterfeit-bags
fake-passport fake-diploma buy-diploma buy-essay essay-cheap cheap-essays fake-id buy-followers cheap-followers
fake-followers buy-likes cheap-likes instant-followers buy-links cheap-links buy-backlinks cheap-backlinks
backlinks-seo link-farm seo-farm seo-backlinks seo-spam spam-links spam-mailer bulk-mailer bulk-spam
fast-loans payday-loans payday-cash instant-loans instant-cash cash-loans easy-cash bad-credit-loans no-credit-loans
quick-cash fast-cash earn-cash make-money-fast get-rich-quick easy-money rich-quick-scheme money-doubler
crypto-doubler bitcoin-doubler crypto-giveaway bitcoin-giveaway free-bitcoin free-crypto crypto-pump forex-profit
forex-signals binary-options-profit guaranteed-profit double-your-bitcoin win-prize claim-prize free-prize
free-giveaway win-iphone free-iphone free-gift-cards gift-cards-generator claim-reward free-vbucks free-robux
adult-cams live-cams sex-cams nude-cams webcam-girls cam-girls adult-videos adult-chat adult-dating sex-chat
sex-videos sex-dating free-sex xxx-videos xxx-cams xxx-movies free-xxx porn-tube free-porn porn-videos gay-porn
porn-movies teen-porn hd-porn porn-pics nude-girls nude-pics nude-celebs hot-singles hot-girls sexy-singles
sexy-girls sexy-pics erotic-videos erotic-chat erotic-massage escort-girls escort-agency local-escorts hookup-tonight
milf-dating hentai-porn hentai-videos fetish-videos fetish-chat strip-cams
malware-download free-keygen keygen-download keygen-crack crack-download cracked-software cracked-games serial-crack
serial-keygen warez-download warez-torrent free-warez torrent-movies torrent-download pirate-torrent pirate-movies
pirate-streams free-streams-hd nulled-scripts nulled-themes cracked-apps hack-tool hack-accounts game-hack cheat-hack
password-stealer account-hacker botnet-rental exploit-kit ransomware-kit trojan-download virus-alert-fix
phishing-login phishing-kit verify-account-login account-suspended-login secure-login-verify confirm-password-login
wallet-verify bank-verify-account paypal-verify update-billing-verify tech-support-scam
ad-tracker ads-tracker click-tracking click-tracker pop-ads pop-under-ads popup-ads banner-ads ad-server ads-server
ad-network ads-network ad-clicks pay-per-click-ads traffic-exchange buy-traffic cheap-traffic click-bait-ads
"""
ALLOWED_NAMES = """
daily-news city-news world-news local-news evening-news news-today morning-post daily-herald weekly-journal
city-journal science-journal medical-journal law-journal the-times sunday-times press-agency free-press radio-news
science-news science-museum popular-science computer-science data-science science-school history-museum art-museum
city-museum maritime-museum world-history local-history art-history military-history history-today history-society
public-library city-library open-library free-library digital-library library-archive national-archive film-archive
photo-archive public-school high-school primary-school music-school art-school language-school driving-school
school-district university-press state-university open-university university-hospital university-library
technical-college community-college medical-college business-college student-union student-housing research-lab
research-institute cancer-research market-research physics-lab chemistry-lab math-lectures math-lessons
physics-lectures online-courses language-course cooking-course free-courses online-lessons piano-lessons
health-clinic dental-clinic animal-clinic children-hospital city-hospital public-health mental-health
womens-health health-insurance family-doctor family-health local-pharmacy-hours nursing-home physical-therapy
weather-report weather-forecast local-weather weather-radar mountain-weather travel-guide travel-blog travel-tips
travel-agency city-guide hiking-guide hiking-trails mountain-hiking bike-trails beach-hotel city-hotel mountain-hotel
hotel-booking train-tickets train-station bus-station airport-parking airport-guide car-rental bike-rental
cooking-recipes easy-recipes family-recipes vegan-recipes baking-recipes cake-recipes kitchen-tips kitchen-garden
home-kitchen italian-restaurant family-restaurant pizza-restaurant restaurant-guide coffee-house coffee-shop tea-house
wine-guide wine-shop craft-beer bakery-shop garden-tips garden-center home-garden flower-garden flower-shop
garden-tools home-repair car-repair bike-repair phone-repair watch-repair shoe-repair bike-shop book-shop toy-shop
music-shop pet-shop gift-shop online-shop hardware-store furniture-store shoe-store grocery-store book-store
music-review book-review movie-reviews film-reviews game-reviews product-reviews book-club chess-club tennis-club
football-club sailing-club football-results football-league baseball-league hockey-league tennis-results
sports-news sports-center swimming-center youth-sports running-shoes film-festival music-festival jazz-festival
food-festival city-theater national-theater movie-theater concert-hall jazz-music folk-music classical-music
photo-gallery art-gallery nature-photos family-photos wedding-photos photo-studio design-studio dance-studio
yoga-studio local-council city-council town-hall city-hall national-park city-park water-park state-parks
public-transport public-works tax-office post-office patent-office law-office law-review law-firm family-law
consumer-rights human-rights legal-aid open-data open-source open-maps street-maps world-maps data-archive
software-docs software-guide software-engineering developer-docs developer-forum code-forum code-examples
web-design web-hosting web-developer cloud-storage computer-repair computer-club linux-guide python-docs
small-business business-news business-school business-directory job-market job-search jobs-today career-guide
career-center real-estate house-prices apartment-rental home-insurance car-insurance savings-bank national-bank
community-bank credit-union stock-market farm-stories family-farm organic-farm dairy-farm wind-farm farm-market
farmers-market animal-shelter dog-training cat-care wild-birds bird-watching nature-reserve ocean-research
space-agency space-news kids-games board-games puzzle-games card-games free-games video-games craft-ideas
sewing-patterns knitting-patterns parenting-tips baby-care youth-center community-center church-community
charity-shop red-cross food-bank fire-department police-department electric-company water-company
blog/travel-notes wiki/physics wiki/history www/index m/home example/about blog/archive shop/contact
news/articles en/page docs/install help/contact forum/topics
"""


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def parse_rules(lines: Iterable[str]) -> list[Rule]:
    """Rules written as ``allow example.org/news/``, the one to prefer first: the longest wins."""
    rules = []
    for line in lines:
        verdict, _, target = line.strip().partition(" ")
        host, slash, path = target.strip().partition("/")
        rules.append(Rule(verdict, host.lower(), slash + path))
    return sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.text))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), A_TO_Z, A_TO_Z.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Segmenter:
    """Splits a name into the words with the highest product of unigram probabilities."""

    def __init__(self, counts: dict[str, int]):
        self.total = sum(counts.values()) + 1
        self.cost = {w: -math.log(n / self.total) for w, n in counts.items() if n}
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _unknown(self, length: int) -> float:
        # Ten times rarer with each letter, so known words win over long unknown ones.
        return math.log(self.total) + length * math.log(10)

    def _split(self, name: str) -> tuple[str, ...]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                cost = self.cost.get(name[start:end])
                options.append((best[start] + (self._unknown(end - start) if cost is None else cost), start))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return tuple(reversed(words))

    def tokens(self, address: str) -> list[str]:
        """Words of a host and path; digits and punctuation only separate."""
        return [w for run in re.findall(r"[^\W\d_]+", address.lower()) for w in self.split(run)]


class AddressClassifier:
    """Multinomial naive Bayes over the words of addresses; words never seen say nothing."""

    def __init__(self, segmenter: Segmenter, examples: Iterable[tuple[str, bool]]):
        self.segmenter = segmenter
        words, labels = {True: Counter(), False: Counter()}, Counter()
        for address, blocked in examples:
            words[blocked].update(segmenter.tokens(address))
            labels[blocked] += 1
        seen = words[True].keys() | words[False].keys()
        log_of = {
            blocked: {w: math.log((words[blocked][w] + 1) / (words[blocked].total() + len(seen))) for w in seen}
            for blocked in (True, False)
        }
        self.prior = math.log((labels[True] + 1) / (labels[False] + 1))
        self.weight = {w: log_of[True][w] - log_of[False][w] for w in seen}

    def log_odds(self, address: str) -> float:
        """Above zero: more likely one to block."""
        return self.prior + sum(self.weight.get(w, 0.0) for w in self.segmenter.tokens(address))


def default_examples() -> list[tuple[str, bool]]:
    return [(n, True) for n in BLOCKED_NAMES.split()] + [(n, False) for n in ALLOWED_NAMES.split()]


def page_word_counts(pages: DataFrame, html: str = "html", url: str = "url") -> dict[str, int]:
    """How often words stand in the text of all pages.

    Only words that some address contains can matter for splitting names, so only these
    are listed; the empty word stands for all others, which count in the total.
    """
    markup = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    letters = r"[^\p{L}]+"
    text = F.lower(F.regexp_replace(F.col(html), markup, " "))
    counts = pages.select(F.explode(F.split(text, letters)).alias("word")).where("word != ''").groupBy("word").count()
    address = F.lower(F.concat(host_of(F.col(url)), path_of(F.col(url))))
    names = pages.select(F.explode(F.split(address, letters)).alias("name")).where("name != ''").distinct()
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))
    parts = starts.select(F.explode(F.transform(sizes, lambda n: F.substring("name", F.col("start"), n))).alias("part")).distinct()
    found = counts.join(parts.withColumn("named", F.lit(True)), F.col("word") == F.col("part"), "left")
    known = F.when(F.col("named"), F.col("word")).otherwise("")
    return {r["known"]: r["n"] for r in found.groupBy(known.alias("known")).agg(F.sum("count").alias("n")).collect()}


def judge(
    pages: DataFrame,
    rules: Iterable[str],
    word_counts: dict[str, int],
    examples: Iterable[tuple[str, bool]] | None = None,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_odds`` and ``verdict`` to ``pages``.

    The longest rule that fits an address decides; ``rule`` is NULL where none does, and
    the classifier's ``log_odds`` decide then (NULL where a rule did). Existing columns of
    these names are replaced.

    A NULL address or one without ``://`` has an empty host and path, fits no rule and is
    judged like any other without evidence: allowed. Repeated rows are judged alike.
    """
    examples = list(examples or default_examples())
    counts = Counter(word_counts)
    common = max(1, sum(word_counts.values()) // 10_000)
    for address, _ in examples:
        # The examples' words are surely words; at least as frequent as a common one.
        for word in re.findall(r"[^\W\d_]+", address.lower()):
            counts[word] = max(counts[word], common)
    model = pages.sparkSession.sparkContext.broadcast(AddressSpec(dict(counts), examples))

    @F.pandas_udf("double")
    def log_odds(host: pd.Series, path: pd.Series) -> pd.Series:
        classifier = model.value.classifier()
        return (host + path).map(classifier.log_odds).astype("float64")

    fitting = parse_rules(rules)
    fits = lambda r: (
        ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    )
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(fitting):
        rule, ruled = F.when(fits(r), r.text).otherwise(rule), F.when(fits(r), r.verdict).otherwise(ruled)
    return (
        pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
        .withColumns({"rule": rule, "log_odds": log_odds("host", "path"), "verdict": ruled})
        .withColumns(
            {
                "log_odds": F.when(F.col("rule").isNull(), F.col("log_odds")),
                "verdict": F.coalesce("verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")),
            }
        )
    )


class AddressSpec:
    """What a classifier is built from; each Python worker builds it once."""

    def __init__(self, counts: dict[str, int], examples: list[tuple[str, bool]]):
        self.counts, self.examples, self._built = counts, examples, None

    def classifier(self) -> AddressClassifier:
        if self._built is None:
            self._built = AddressClassifier(Segmenter(self.counts), self.examples)
        return self._built
