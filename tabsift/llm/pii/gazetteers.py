"""Lowercase lookup lists for the gazetteer labeler."""

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    alejandro alice andreas andrew antonio barbara camille carlos carmen charles christopher claire daniel david
    elizabeth emily emma francisco françois george isabel jacques james jane javier jean jennifer jessica john josé
    joseph juan julia jürgen karen klaus laura linda lucía manuel margaret maria maría marie mary matthew michael
    miguel monika nathalie nicolas olivia patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
""".split()

# Common family names in the same languages.
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález hoffmann
    jackson johnson jones lefebvre lópez martin martínez meyer miller moreau müller pérez robinson rodríguez sánchez
    schmidt schneider schulz smith taylor thompson wagner weber williams wilson
""".split()

# Words indicating that a pair of capitalised words is a place, organisation or title rather than a person.
NON_PERSON_WORDS = """
    airport association avenue bank church city college company corporation county foundation general hospital hotel
    inc institute lake license ltd museum national new park public river road saint san school software states street
    united university
""".split()

# Common top-level domains.
TOP_LEVEL_DOMAINS = "au br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org ru uk us".split()

# Local parts of role-based email addresses, which do not belong to an individual.
ROLE_MAILBOXES = "abuse admin info noreply postmaster sales support webmaster".split()

# Card number prefixes of the major card networks.
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()

# Common international calling codes.
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91".split()

# IBAN country codes.
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se".split()

# Prefixes of loopback, private and link-local addresses, which do not identify an individual.
PRIVATE_NETWORKS = "0. 10. 127. 169.254. 192.168. 255.".split()

# Published prefixes of access keys and tokens.
KEY_PREFIXES = (
    "aiza akia eyj gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)

# Street name suffixes.
STREET_WORDS = "ave avenue blvd boulevard court drive lane place rd road square street terrace".split()

# Password placeholders used in forms and documentation.
PASSWORD_PLACEHOLDERS = (
    "example hidden optional password redacted required string".split()
)
