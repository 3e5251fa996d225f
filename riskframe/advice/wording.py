"""French regex patterns for the content checks, matched against lowercase, unaccented text."""


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split()).replace('_', ' ')})"


# Connectors that introduce a cause or a result.
CAUSE_CONNECTOR_PATTERN = _regex_alternation(
    "car parce_qu[e'] puisqu[e'] vu_qu[e'] etant_donne en_raison a_cause grace_a"
)
RESULT_CONNECTOR_PATTERN = _regex_alternation(
    "donc alors d'ou c'est_pourquoi par_consequent"
)

# A clause describing the remaining human role, which counts as neither a reason nor an action.
HUMAN_ROLE_PATTERN = r"^(?:a garder|a conserver|humain\b|role humain)"

# Non-answers: "don't know" statements, cross-references and remarks about the past.
NON_ANSWER_PATTERN = _regex_alternation(r"""
    ^aucune?_(?:idee|donnee|avis|information|raison) ^pas_d'(?:avis|idee) ^nul_n ne_sai[st]
    (?:impossible|difficile)_(?:de|a)_(?:dire|savoir) inconnu a_(?:preciser|completer|definir)
    non_disponible ^voir\b ^que_faire ^mystere ^bla a_eu_lieu jadis ^c'est_ainsi ^meme_chose
""")
NEGATION_PATTERN = r"^(?:aucune?\b|pas d|plus d|rien\b|nul|sans\b|inutile|impossible)|\bn(?:e |').* pas\b"

# An instruction is a clause that starts with an infinitive, optionally after a modal or negation.
_INSTRUCTION_PREFIX_PATTERN = _regex_alternation(
    r"mieux_vaut_ il_fau\w+_(?:aussi_)? ne_(?:pas|plus)_ (?:on_)?(?:doit|devrait)_"
)
_VERB_LIKE_NOUN_PATTERN = _regex_alternation(
    "metier dossier avenir premier dernier leur notre votre autre nombre"
)
_FUNCTION_WORD_PATTERN = _regex_alternation(
    "l[ea'] les un[e_] d[eu'] des dans vers a_ aux? en_ ces? cette son ses sur"
)
INSTRUCTION_PATTERN = (
    rf"^{_INSTRUCTION_PREFIX_PATTERN}?(?!{_VERB_LIKE_NOUN_PATTERN}\b)"
    rf"(?:s(?:e |')\w+(?:er|ir|re)\b|\w*(?:er|ir|[dt]re|faire|uire|ivre) {_FUNCTION_WORD_PATTERN})"
)

# Word stems for the actions expected in each section.
RETRAINING_PATTERN = _regex_alternation(r"""
    reconver reorient orienter former\b formation(?!_des) apprendre etudier devenir diplome
    stage mobilite bilan tutorat piste_poss changer_de viser
""")
AUTOMATION_PATTERN = _regex_alternation("""
    automatiser deleguer confier numeriser robotiser outiller investir equiper redeployer lancer
    ne_plus_faire
""")
AI_SUPPORT_PATTERN = _regex_alternation(r"""
    ia\b intelligence_artificielle un_assistant assistant_peut copilote en_appui en_support
    s'aider maintenir recruter garder_le ne_pas_suppr
""")

# Word stems for reasons that explain exposure: task characteristics, machine capabilities,
# automation benefits and human skills.
REASON_PATTERN = _regex_alternation(r"""
    routin repetit standard previsib identique stable simple facile chaine volume vari[ea]
    procedure regle tache geste initiative
    machine logiciel automat robot algorithm outils calcule sans_intervention plus_besoin
    cout delai erreur oubli ressaisie attente pics? tracab heures_passent trop_d rapid productiv
    gain econom fiab qualite ouvert
    jugement responsabilite decision confiance presence empathie relation contact humain creativ
    invention talent expertise pratique tour_de_main terrain singulier complex imprevis ethique
    rare recherche penurie
""")

# Economic sector nouns and adjectives, and a lookahead that excludes other senses of those nouns.
_SECTOR_NOUN_PATTERN = _regex_alternation("""
    aeronautique agriculture agroalimentaire assurances? automobile banques? batiment btp chimie
    commerce construction defense distribution education energie enseignement finance
    fonction_publique grande_distribution hotellerie immobilier industries? informatique logistique
    luxe medias metallurgie mines pharmacie presse restauration sante telecom\\w* textile tourisme
    transports?
""")
_SECTOR_ADJECTIVE_PATTERN = _regex_alternation("""
    aerien agricole associatif automobile bancaire commercial culturel educatif energetique
    ferroviaire financier hospitalier hotelier immobilier industriel juridique maritime medical
    minier pharmaceutique prive public tertiaire touristique
""")
_NON_SECTOR_LOOKAHEAD = r"(?! d(?:e |es |u |')| face | devant )"
SECTOR_PATTERN = (
    rf"\b(?:dans l(?:a |e |es |')|en ){_SECTOR_NOUN_PATTERN}\b{_NON_SECTOR_LOOKAHEAD}(?<!gagner en assurance)"
    rf"|\b(?:secteur|milieu|domaine|filiere|branche)s? "
    rf"(?:{_SECTOR_ADJECTIVE_PATTERN}|(?:de la |de l'|du |des )?{_SECTOR_NOUN_PATTERN})"
    r"|\bcet?t?e? (?:secteur|filiere|industrie)\b"
)

# Labels before a colon that are not a single job title, and separators between multiple titles.
NON_ROLE_PATTERN = _regex_alternation("""
    note remarques? conclusion en_resume resume synthese delai exemple attention autres
    tou(?:s|tes)_.* (?:les_)?(?:metiers|postes)\\b.*
""")
ROLE_SEPARATOR_PATTERN = r"(?:[,;/+]|\s(?i:et|ou|and|or|&)\s)\s*"
