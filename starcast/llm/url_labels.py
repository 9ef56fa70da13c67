"""A small hand-labelled table of invented URLs: what a crawl should leave out, and ordinary sites.

All lie in a domain reserved for examples; ``url_filter`` puts one of ``ENDINGS`` behind it.
"""

BLOCKED = """
casino-royal.example/play casino-bonus.example/slots best-casino.example/en/1 mycasino.example/jackpot 
betting-odds.example/football sports-bets.example/live bets-online.example/fr/3 winbig-slots.example/spin
poker-win.example/tables slot-wins.example/bonus jackpot-win.example/es/4 free-spins.example/now lucky-bets.example/en/5
adult-chat.example/live xxx-tube.example/watch adult-dating.example/en/6 hot-adult.example/pics 
porn-free.example/clips sexcam.example/room escort-city.example/list nude-x.example/gallery adult-films.example/de/8
buy-pills.example/online diet-tablets.example/cheap cheap-meds.example/viagra pills-shop.example/en/9 diet-pills.example/offer
viagra-cheap.example/buy pharma-pills.example/es/10 cheap-watches.example/replica replica-cheap.example/bags cheap-loans.example/payday
seo-spam.example/boost spam-mail.example/en/11 spam-blogs.example/post seo-links.example/buy content-farm.example/fr/12 spamlinks.example/page
ad-tracker.example/beacon tracking-pixel.example/view best-ads.example/click clicks-ads.example/banner adserver-track.example/en/13 popup-ads.example/de/14
notes.mountain.example/free-casino-bonus hotel-lake.example/casino-games village.example/slots-bonus players.example/online-poker
royal-slots.example/casino bet-now.example/odds superbets.example/win betting-tips.example/bonus lotto-jackpot.example/play free-slots.example/casino
adult-cams.example/live adults-only.example/gallery free-porn.example/videos sexy-chat.example/adult xxx-movies.example/free river.example/adult-videos
pills-online.example/cheap cheap-viagra.example/pills slim-pills.example/buy meds-online.example/order meadow.example/buy-cheap-pills
spam-links.example/seo seo-farm.example/links link-spam.example/farm click-farm.example/boost harbour.example/spam-links
ads-banner.example/click track-clicks.example/ads ad-server.example/track tracker-ads.example/pixel popads.example/banner
casino-city.example/roulette vip-casino.example/bonus casinos-online.example/en/15 roulette-win.example/spin bingo-bets.example/jackpot
livebets.example/odds free-poker.example/tables poker-bonus.example/fr/16 spins-jackpot.example/slots gambling-tips.example/casino
nude-cams.example/live sexcams.example/adult sex-videos.example/free porn-tube.example/de/17 escort-girls.example/adult nude-pics.example/gallery
adult-shop.example/xxx xxx-pics.example/es/18 pills-direct.example/buy meds-cheap.example/pills pharma-shop.example/viagra replica-bags.example/cheap
payday-loans.example/fast quick-loans.example/payday cheap-replica.example/watches hack-account.example/phish keygen-crack.example/download
warez-tools.example/hack phish-mail.example/login pixel-ads.example/track popup-click.example/ads adclicks.example/banner spammer.example/links
backlinks-seo.example/buy mail-spam.example/boost farm-content.example/seo malware-get.example/setup free-crack.example/keygen warez-free.example/download phish-login.example/account hack-tools.example/en/15
""".split()

ENDINGS = ("com", "net", "org", "info", "co", "io")
"""Top-level domains, dealt in turn to both kinds of sites, so that none of them tells the kinds apart."""

PREFIXES = ("", "www.", "m.", "blog.")
"""Every site is shown to the classifier with each of these, with and without its path, so that the site's own name decides."""

ALLOWED = """
news.example/world/2020 dailynews.example/politics library.example/catalog garden.example/roses weather.example/today
university.example/courses museum.example/visit docs.python-guide.example/tutorial wiki.history.example/rome travel.example/en/21
recipes.example/soup cooking.example/bread theatre.example/tickets therapy-notes.example/articles thornton.example/en/22
brennan.example/fr/23 anderson.example/de/24 hathaway.example/es/25 thoreau.example/en/26 winter.example/en/27
action.example/en/28 station.example/fr/29 nation.example/de/30 motion.example/es/31 tribune.example/en/32 tioga.example/en/33
rethink.example/en/34 northern.example/fr/35 southern.example/en/36 weatherby.example/de/37 another.example/en/38 thistle.example/en/39
thames.example/en/40 theories.example/en/41 thread.example/en/42 the-times.example/en/43 theatre-royal.example/fr/44
rathaus.example/de/45 stadt.example/de/46 wandern.example/de/47 musee.example/fr/48 mairie.example/fr/49 cuisine.example/fr/50
escuela.example/es/51 ciudad.example/es/52 cocina.example/es/53 science.example/papers physics.example/journal maths.example/proofs
forum.cycling.example/thread/7 shop.books.example/item/12 hospital.example/patients city-council.example/minutes parish.example/events
photos.nature.example/birds astronomy.example/stars railway.example/timetable football-club.example/fixtures orchestra.example/concerts
openmaps.example/tiles archive.example/papers/1912 gazette.example/issues school.example/calendar charity.example/donate
apple.example/en/60 bakery.example/de/61 beach.example/fr/62 bicycle.example/es/63 boat.example/en/64 bridge.example/de/65 butter.example/fr/66
camera.example/es/67 candle.example/en/68 carpet.example/de/69 castle.example/fr/70 cheese.example/es/71 chess.example/en/72 choir.example/de/73
church.example/fr/74 cinema.example/es/75 climate.example/en/76 coffee.example/de/77 compass.example/fr/78 concert.example/es/79 cotton.example/en/80
cricket.example/de/81 dance.example/fr/82 dentist.example/es/83 desert.example/en/84 doctor.example/de/85 dolphin.example/fr/86 drawing.example/es/87
engine.example/en/88 estate.example/de/89 family.example/fr/90 farmers.example/es/91 ferry.example/en/92 fishing.example/de/93 flower.example/fr/94
forest.example/es/95 fountain.example/en/96 furniture.example/de/97 gallery.example/fr/98 geology.example/es/99 glass.example/en/100 grammar.example/de/101
guitar.example/fr/102 hiking.example/es/103 history.example/en/104 holiday.example/de/105 horse.example/fr/106 island.example/es/107 jacket.example/en/108
kitchen.example/de/109 lamp.example/fr/110 language.example/es/111 lawyer.example/en/112 letters.example/de/113 lighthouse.example/fr/114 market.example/es/115
medicine.example/en/116 mineral.example/de/117 mirror.example/fr/118 mountain.example/es/119 music.example/en/120 ocean.example/de/121 office.example/fr/122
paint.example/es/123 palace.example/en/124 paper.example/de/125 pencil.example/fr/126 piano.example/es/127 planet.example/en/128 plumber.example/de/129
poetry.example/fr/130 pottery.example/es/131 puzzle.example/en/132 rabbit.example/de/133 radio.example/fr/134 river.example/es/135 sailing.example/en/136
salad.example/de/137 school.example/fr/138 sculpture.example/es/139 singing.example/en/140 soccer.example/de/141 spring.example/fr/142 stable.example/es/143
stories.example/en/144 summer.example/de/145 surgery.example/fr/146 tailor.example/es/147 teacher.example/en/148 tennis.example/de/149 tower.example/fr/150
train.example/es/151 valley.example/en/152 village.example/de/153 violin.example/fr/154 walking.example/es/155 water.example/en/156 weaving.example/de/157
window.example/fr/158 winery.example/es/159 wood.example/en/160 writing.example/de/161 yoga.example/fr/162 zoology.example/es/163
ironing.example/en/54 thing.example/en/55 shell.example/en/56 enable.example/en/57 ethan.example/en/58 hearth.example/en/59
""".split()
