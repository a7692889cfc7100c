"""Word lists for generating synthetic customers, stores and products."""

MALE_NAMES = """
    Aaron Abel Adrian Alvin Amos Anton Bruno Calvin Cedric Clark Conrad Damian Dexter Edgar Elias
    Emmett Felix Gavin Gideon Hector Hugo Ivan Jasper Jonas Kelvin Leon Lionel Malik Marcus Milo
    Nolan Omar Oscar Pablo Quentin Rafael Silas Tobias Victor Wesley
""".split()

FEMALE_NAMES = """
    Ada Alma Amara Beatrice Bianca Camille Celia Clara Daphne Delia Edith Elena Esther Fiona Freya
    Gemma Greta Hazel Imani Ingrid Iris Jolene Judith Keira Leila Lucia Mabel Marisol Nadia Noelle
    Odette Paloma Priya Ramona Selma Sylvia Tessa Vera Willa Yvette
""".split()

# Last names, cities, states and streets are all built from a stem and a suffix.
NAME_STEMS = """
    Alder Amber Ash Bar Birch Black Bram Brook Cald Carr Clay Cran Dal Dun Elm Ever Fair Fen Gar
    Glen Hal Hart Haw Holl Iron Kes Kings Lang Lark Lind Mar Mel North Oak Pem Pen Quill Rad Red
    Rook Row Sedge Shel Stan Thorn Tor Under Wake West Whit
""".split()
LAST_NAME_SUFFIXES = (
    "by combe croft den er ett ham ley low man more ridge son well wick".split()
)
CITY_SUFFIXES = (
    "borough bridge bury dale field ford haven mouth port stead ton ville".split()
)
STATE_SUFFIX = "land"
STREET_TYPES = "Avenue Close Court Drive Lane Road Street Way".split()

# The `.example` TLD is reserved, so generated addresses never reach a real mailbox.
EMAIL_DOMAINS = """
    airmail.example courier.example inbox.example letterbox.example mailroom.example
    pigeon.example postmark.example telegram.example
""".split()

STORES = [
    f"{stem}{CITY_SUFFIXES[index % len(CITY_SUFFIXES)]}, {stem[:2].upper()}"
    for index, stem in enumerate(NAME_STEMS)
]

# A product name combines one word from each list in its category's style.
_DEVICES = (
    "Ampero Bitwell Corvex Dynalux Kestron Novatek Pixelon Voltara".split(),
    "Charger Console Drone Earbuds Notebook Projector Router Webcam".split(),
    ["Air", "Go", "Mini", "Studio", ""],
)
_CLOTHES = (
    "Bobbin Drapery Hemline Loomis Seamly Tailorry Threadway Weftwood".split(),
    "Blazer Boots Cardigan Chinos Hoodie Parka Scarf Skirt".split(),
)
_BOOKS = (
    "Concise Everyday Forgotten Illustrated Modern Practical Quiet Wild".split(),
    "Astronomy Baking Birds Journeys Letters Puzzles Rivers Woodwork".split(),
    ["Book"],
)
_FOODS = (
    "Classic Honeyed Roasted Smoked Spiced".split(),
    "Almonds Biscuits Chutney Cider Cocoa Crackers Granola Lentils Noodles Olives".split(),
)
GENERIC_PRODUCTS = (
    "Amber Azure Coral Crimson Golden Indigo Ivory Jade Olive Silver Slate Teal".split(),
    "Basket Bundle Case Compass Kit Lamp Mat Organizer Pouch Rack Set Stand Tote Tray".split(),
)
PRODUCT_STYLES = {
    ("Electronics", "Gadgets"): _DEVICES,
    ("Clothing", "Apparel"): _CLOTHES,
    ("Books", "Reading"): _BOOKS,
    ("Food & Beverages", "Pantry & Drinks"): _FOODS,
}
