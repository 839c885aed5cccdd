"""Fixed vocabularies of the warehouse: country names, regions, shapes, weekdays.

These values are stored in the warehouse's tables as codes and labels, so they
are stated here literally, in natural order.
"""

# Country names searched, in this order, inside a city's trailing parenthesis
# when the country code is missing; the first name contained wins.
COUNTRY_NAMES = [
    ("turkey", "tr"), ("sweden", "se"), ("iceland", "is"), ("mexico", "mx"),
    ("france", "fr"), ("germany", "de"), ("italy", "it"), ("spain", "es"),
    ("india", "in"), ("japan", "jp"), ("brazil", "br"), ("china", "cn"),
    ("australia", "au"), ("canada", "ca"), ("uk", "gb"), ("england", "gb"),
    ("scotland", "gb"), ("ireland", "ie"), ("portugal", "pt"), ("netherlands", "nl"),
    ("russia", "ru"), ("argentina", "ar"), ("chile", "cl"), ("colombia", "co"),
    ("new zealand", "nz"), ("south africa", "za"), ("norway", "no"),
    ("denmark", "dk"), ("finland", "fi"), ("switzerland", "ch"), ("austria", "at"),
    ("belgium", "be"), ("poland", "pl"), ("czech", "cz"), ("greece", "gr"),
]

DEFAULT_COUNTRY = "us"

# World region of each two-letter country code; anything else is OTHER_REGION.
REGIONS = {
    "America do Norte": ["us", "ca"],
    "America Central": ["mx"],
    "America do Sul": ["br", "ar", "cl", "co"],
    "Europa": ["gb", "de", "fr", "it", "es", "pt", "nl", "be", "ch", "at", "se",
               "no", "dk", "fi", "pl", "cz", "gr", "ie", "is", "ru"],
    "Asia": ["in", "jp", "cn"],
    "Oceania": ["au", "nz"],
}
OTHER_REGION = "Outros"

# Raw shape -> Portuguese normalised name; anything else is UNKNOWN_SHAPE.
SHAPE_NAMES = {
    "light": "luz", "flash": "luz", "flare": "luz",
    "fireball": "bola de fogo",
    "circle": "disco", "disk": "disco",
    "sphere": "esfera", "oval": "oval", "round": "redondo", "dome": "cúpula", "egg": "ovo",
    "triangle": "triângulo", "chevron": "chevron", "delta": "delta", "cross": "cruz",
    "diamond": "diamante", "rectangle": "retângulo", "hexagon": "hexágono",
    "pyramid": "pirâmide", "crescent": "crescente",
    "cigar": "charuto", "cylinder": "cilindro", "cone": "cone", "teardrop": "lágrima",
    "formation": "formação", "changing": "mutável", "changed": "mutável",
    "other": "outro",
}
UNKNOWN_SHAPE = "desconhecido"

# Normalised shape name -> shape group; anything else is OTHER_SHAPE_GROUP.
SHAPE_GROUPS = {
    "luz": "Luminoso", "bola de fogo": "Luminoso",
    "disco": "Circular", "esfera": "Circular", "oval": "Circular",
    "redondo": "Circular", "cúpula": "Circular", "ovo": "Circular",
    "triângulo": "Angular", "chevron": "Angular", "delta": "Angular", "cruz": "Angular",
    "diamante": "Angular", "retângulo": "Angular", "hexágono": "Angular",
    "pirâmide": "Angular", "crescente": "Angular",
    "charuto": "Alongado", "cilindro": "Alongado", "cone": "Alongado", "lágrima": "Alongado",
    "formação": "Complexo", "mutável": "Complexo",
}
OTHER_SHAPE_GROUP = "Indefinido"

# Weekday names from Monday (Spark's weekday() == 0) to Sunday.
WEEKDAYS = ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
            "Sexta-feira", "Sábado", "Domingo"]

# Report sources of dim_fonte, in key order.
SOURCES = ["NUFORC", "HuggingFace", "GEIPAN"]

# Airfield types that can be a report's nearest airport.
AIRPORT_TYPES = ["small_airport", "medium_airport", "large_airport"]
