"""A small table of labelled URLs, by kind of site, to train the URL classifier.

All hosts are invented and lie under reserved example domains. Both labels have
the same domains, prefixes and neutral paths, so only the words of a site count.
Sites to allow are in the majority, as a name without evidence should pass.
"""

from __future__ import annotations

# Host names and paths of sites to allow.
ALLOWED_SITES = {
    "libraries": (
        "city-library rare-books reading-room county-archive manuscripts bookmobile",
        "catalogue opening-hours",
    ),
    "news": (
        "daily-herald evening-post local-news morning-paper newsroom the-gazette tribune press-review",
        "politics world",
    ),
    "universities": (
        "physics-faculty university-north open-lectures graduate-school campus thesis-server",
        "research lectures",
    ),
    "schools": (
        "primary-school maths-homework teachers-room alphabet-songs school-district kindergarten middlesex-college",
        "timetable lessons",
    ),
    "health": (
        "city-hospital nursing-care sleep-advice childrens-clinic therapists medicine-journal vaccines "
        "pharmacy-students",
        "advice visitors",
    ),
    "government": (
        "town-council parliament tax-office essex-county national-statistics civil-registry embassy",
        "forms minutes",
    ),
    "law": (
        "court-records legal-texts notaries consumer-rights statutes labour-law patent-office",
        "statutes cases",
    ),
    "museums": (
        "art-museum maritime-history castle-ruins sculpture-park national-gallery heritage-trust",
        "exhibitions tickets",
    ),
    "science": (
        "science-weekly astronomy marine-biology bird-watch geology-maps climate-data insects "
        "statistics-and-probability animal-tracks",
        "articles species",
    ),
    "software": (
        "code-docs open-source python-guide database-manual linux-users compiler-notes web-standards network-security",
        "manual reference",
    ),
    "cooking": (
        "home-baking soup-kitchen vegetarian-recipes bread-and-cheese family-dinners slow-food",
        "recipes desserts",
    ),
    "gardens": (
        "garden-notes tomato-growers farmers-market tree-nursery organic-farm beekeepers orchard",
        "spring seeds",
    ),
    "travel": (
        "mountain-huts coast-walks railway-journeys island-ferries cycling-routes camping-guide hostels",
        "routes maps",
    ),
    "sport": (
        "football-club chess-league athletics rowing-team winter-sports swimming tennis-results table-tennis",
        "results fixtures",
    ),
    "music": (
        "choir-online folk-songs jazz-records concert-hall piano-lessons symphony opera-house dance-world",
        "reviews programme",
    ),
    "forums": (
        "woodwork-forum parents-talk bike-repair model-trains knitting-circle radio-amateurs",
        "thread members",
    ),
    "weather": (
        "weather-station storm-warnings tide-tables snow-report river-levels air-quality",
        "forecast today",
    ),
    "trade": (
        "hardware-store village-bakery book-shop savings-bank insurance-advice furniture-makers car-workshop "
        "toy-store flower-delivery travel-agency",
        "contact prices",
    ),
    "community": (
        "red-cross-local volunteers church-parish food-bank animal-shelter scouts fire-brigade",
        "events donate",
    ),
    "languages": (
        "dictionary learn-spanish translation-notes grammar-help word-origins sign-language",
        "lesson words",
    ),
    "writing": (
        "travellers-diary short-stories poetry-corner essays-and-letters film-critic photo-journal",
        "archive about",
    ),
    "transport": (
        "harbour-master bus-timetable airport-shuttle tram-museum bridge-tolls canal-boats night-trains road-works",
        "timetable fares",
    ),
    "families": (
        "grandparents our-wedding-photos baby-names family-tree cousins-reunion holiday-letters neighbours",
        "photos guestbook",
    ),
    "crafts": (
        "pottery-class quilt-makers wood-carving watercolour-painting leather-goods glass-blowers candle-shop",
        "patterns courses",
    ),
    "companies": (
        "northern-steel smart-windows meridian-shipping garrison-architects waterworks plumbing-supplies paper-mill",
        "products careers",
    ),
    "research": (
        "plasma-lab arctic-expedition genome-atlas soil-survey ethnography math-preprints telescope-north",
        "data publications",
    ),
    "theatre": (
        "puppet-theatre open-air-stage shakespeare-players youth-drama matinee ballet-school",
        "season cast",
    ),
    "computing": (
        "hobby-electronics retro-computers evening-coder wireless-notes keyboard-builders pixel-art",
        "projects downloads",
    ),
    "outdoors": (
        "national-park hiking-club rock-climbers lake-swimming winter-trails wild-flowers nature-reserve",
        "maps rules",
    ),
    "history": (
        "medieval-trade ancient-greece battlefield-tours roman-roads old-postcards oral-histories",
        "timeline sources",
    ),
    "personal": (
        "annas-notebook mr-henderson notes-from-lisbon quiet-corner carla-writes ink-and-paper",
        "archive about",
    ),
}
# Host names and paths of sites to block.
BLOCKED_SITES = {
    "gambling": (
        "casino-royal lucky-casino mega-slots poker-bonus bet-online sportsbets jackpot-city roulette-vip bingo-cash "
        "betting-tips vegas-spins holdem-club keno-draws wager-now high-roller dice-games bookmaker-odds parlay-picks",
        "free-spins bonus",
    ),
    "pharmacy": (
        "buy-viagra cialis-online discount-pills pills-express no-prescription-meds cheap-meds diet-pills "
        "steroids-shop rx-drugstore generic-tablets valium-by-mail oxycodone-sale kamagra levitra-store "
        "painkillers-cheap weight-loss-miracle growth-hormone",
        "order-now discount",
    ),
    "adult": (
        "xxx-videos free-porn porntube sexcams hot-nudes adult-movies adults-only webcam-girls erotic-clips nude-pics "
        "sexy-babes strip-show fetish-club amateur-sex playmates-naked uncensored-photos",
        "cams hot-girls",
    ),
    "dating": (
        "hookup-tonight sexy-singles flirt-now casual-affairs milf-dates mail-order-brides naughty-chat",
        "join-free girls",
    ),
    "loans": (
        "payday-loans fast-cash instant-loan bad-credit-ok cash-advance debt-wipe easy-money",
        "apply-now cash",
    ),
    "schemes": (
        "crypto-doubler bitcoin-profit get-rich-quick forex-robot make-money-fast passive-income-secret "
        "double-your-coins pump-signals mlm-leads airdrop-hunter",
        "invest-now profit",
    ),
    "prizes": (
        "win-free-phone claim-your-prize gift-card-winner free-iphone lottery-winner you-won",
        "claim prize",
    ),
    "fakes": (
        "replica-watches fake-rolex cheap-handbags designer-outlet-sale counterfeit-ids buy-diploma imitation-bags "
        "fake-passports clone-phones essays-for-sale",
        "buy-now sale",
    ),
    "links": (
        "link-exchange buy-backlinks seo-links spam-links linkfarm spammy-directory article-spinner traffic-bot "
        "rank-booster",
        "backlinks submit-link",
    ),
    "tracking": (
        "adserver ad-tracker clicktrack pixel-tracking popads banner-ads ads-delivery track-clicks adclick "
        "retarget-pixel",
        "click redirect",
    ),
    "piracy": (
        "warez-download cracked-games torrent-movies keygen-serials free-movies-hd nulled-scripts cracked-apk "
        "leaked-albums stream-free-sports license-keys-free",
        "crack download-free",
    ),
    "fraud": (
        "verify-account-login secure-paypa1 password-reset-alert virus-cleaner-free driver-updater-pro "
        "inheritance-transfer refund-helpdesk fake-invoice ransom-unlock wallet-recovery",
        "login-verify scan-now",
    ),
}

_PREFIXES = ("", "www.", "m.", "blog.")
_DOMAINS = ("example.com", "example.net", "example.org")
_NEUTRAL_PATHS = ("", "index.html", "en/{}", "page/{}", "{}.html", "de/{}", "fr/{}", "es/{}")


def labelled_sites() -> list[tuple[str, str, float]]:
    """Rows ``(kind, url, blocked)``: each host once with a path of its kind and once with a neutral one."""
    rows = []
    for sites, blocked in ((ALLOWED_SITES, 0.0), (BLOCKED_SITES, 1.0)):
        at = 0
        for kind, (hosts, paths) in sites.items():
            own_paths = paths.split()
            for name in hosts.split():
                host = f"https://{_PREFIXES[at % 4]}{name}.{_DOMAINS[at % 3]}/"
                rows.append((kind, host + own_paths[at % len(own_paths)], blocked))
                rows.append((kind, host + _NEUTRAL_PATHS[at % 8].format(at * 37 % 1000), blocked))
                at += 1
    return rows
