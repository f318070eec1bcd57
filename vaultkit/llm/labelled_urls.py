"""A small table of labelled addresses, from which the address model learns when no other table is given.

All names are made up.  Every name is combined with the same subdomains, suffixes
and paths, so that only its words tell unwanted addresses from ordinary ones.
"""

from __future__ import annotations

# Gambling, adult pages, medicines without prescription, fake prizes and loans, pirated files, link farms and trackers.
UNWANTED = """
royalroulette poker-palace jackpot777 casinogrande online-betting bingo.luckyspin slotmachines blackjack-table
gamblers lotto-winners sportsbet24 wagering hot-singles pornotube xxxvideos nude-cams escorts sexchat erotic-stories
webcamgirls fetish-club buy-viagra cialisonline discount-pharmacy no-prescription dietpills miracle-cure steroidshop
slimming-tea hairlossremedy claim-your-prize giveaway freegiftcards instant-loans payday-cash quickmoney get-rich-fast
bitcoindoubler forex-signals debtrelief cheaploans secret-profits torrentbay cracked-software keygens warez-download
fullmovies4free serialkeys buy-followers backlinks seo-links linkfarm articlespinner traffic-exchange adserver
tracker.popunder banner-exchange clickbait affiliate-offers spammail replica-watches fakehandbags cheap-tobacco
psychic-hotline hackaccounts password-stealer
""".split()

# Reference works, schools, public bodies, news, hobbies, shops, health advice and software.
ORDINARY = """
cityarchive public-library museum1900 encyclopedia open-textbooks maps.oldtown dictionaries history-society genealogy
night-school university24 teaching physics-lectures kindergarten studentunion town-council parliament taxoffice
court-records busandtrain weather-station evening-herald localnews radio-orchestra village-gazette worldreport
science-journal gardeners bread-baking birdwatching learn-to-knit chessclub mountainhiking model-railways
vintage-bicycles homebrewing how-to-paint pianolessons family-recipes bookshop furniture hardware-store hospital
childrens-clinic firstaid healthy-cooking sleepresearch4all physiotherapy software-manual compilers data-tables
sourcecode mathsforum question-answers developers astronomy robot-workshop translation poetry-readings theatregroup
church-music filmfestival travel-diary harbour-guide volunteers animal-shelter
""".split()

BELOW = ("", "www.", "m.", "blog.")
SUFFIXES = ("com", "net", "org")
PATHS = ("/", "/en/12", "/de/345", "/fr/6", "/es/78", "/about.html", "/2021/05/notes", "/index.php")


def labelled(names: list[str], label: int) -> list[tuple[str, int]]:
    """Eight addresses of each name."""
    return [(f"http://{BELOW[i % 4]}{name}.example.{SUFFIXES[i % 3]}{path}", label) for name in names for i, path in enumerate(PATHS)]


LABELLED_URLS = labelled(UNWANTED, 1) + labelled(ORDINARY, 0)
