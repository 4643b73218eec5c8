"""Fixed values the feed's jobs and reports depend on.

These must stay exactly as written: stored codes and labels appear in stored
tables and dashboards, and the word rules decide which words are counted.
"""

# Firehose collection ids that are counted, and the event type each one becomes.
COLLECTION_EVENT_TYPES = {
    "app.bsky.feed.post": "post",
    "app.bsky.feed.like": "like",
    "app.bsky.feed.repost": "repost",
    "app.bsky.graph.follow": "follow",
}

# Event types in the order dashboards show them.
EVENT_TYPES = ("post", "like", "repost", "follow")

# Code for "not applicable": the language and content type of non-posts.
NOT_APPLICABLE = "na"
# Language code of a post that declares no language.
UNDETERMINED = "und"
# Content type of a post whose embed matches no rule.
PLAIN_TEXT = "txt"

# Content-type rules, tried in order: the first case-sensitive substring of the
# embed type that matches gives the code (so "recordWithMedia" is "cit").
CONTENT_TYPE_RULES = (
    ("images", "img"),
    ("video", "vid"),
    ("external", "link"),
    ("record", "cit"),
)

# Stopwords dropped from word counts, whatever the post's language
# (Portuguese, English and Spanish; 69 words).
STOPWORDS = (
    "que", "não", "nao", "para", "com", "uma", "por", "mais", "como", "mas",
    "dos", "das", "ele", "ela", "isso", "está", "esta", "são", "sao", "foi",
    "tem", "muito", "você", "voce", "meu", "minha", "sem", "pra",
    "and", "for", "you", "this", "that", "with", "have", "are", "was", "but",
    "not", "your", "all", "can", "out", "just", "they", "what", "when", "from",
    "his", "her", "its", "our", "who", "will", "one", "get", "got", "like", "the",
    "los", "las", "una", "del", "pero", "más", "son", "muy", "este", "porque",
)

# Event-type dimension: code and label.
EVENT_TYPE_LABELS = (
    ("post", "Publicação"),
    ("like", "Curtida"),
    ("repost", "Republicação"),
    ("follow", "Novo seguidor"),
    ("na", "Não aplicável"),
)

# Content-type dimension: code and label.
CONTENT_TYPE_LABELS = (
    ("txt", "Texto"),
    ("img", "Imagem"),
    ("link", "Link"),
    ("cit", "Citação"),
    ("vid", "Vídeo"),
    ("na", "Não aplicável"),
)

# Language dimension: code and label (34 codes).
LANGUAGE_LABELS = (
    ("pt", "Português"), ("en", "Inglês"), ("es", "Espanhol"),
    ("ja", "Japonês"), ("fr", "Francês"), ("de", "Alemão"),
    ("it", "Italiano"), ("ru", "Russo"), ("ko", "Coreano"),
    ("zh", "Chinês"), ("nl", "Holandês"), ("pl", "Polonês"),
    ("tr", "Turco"), ("ar", "Árabe"), ("id", "Indonésio"),
    ("uk", "Ucraniano"), ("sv", "Sueco"), ("fa", "Persa"),
    ("th", "Tailandês"), ("vi", "Vietnamita"), ("hi", "Hindi"),
    ("cs", "Tcheco"), ("fi", "Finlandês"), ("da", "Dinamarquês"),
    ("no", "Norueguês"), ("hu", "Húngaro"), ("ro", "Romeno"),
    ("el", "Grego"), ("he", "Hebraico"), ("ca", "Catalão"),
    ("ne", "Nepalês"),
    ("und", "Indefinido"), ("outro", "Outro"), ("na", "Não aplicável"),
)

# Label given to a language code that is not in the dimension.
OTHER_LANGUAGE_LABEL = "Outro"

# Periods of the day by UTC hour: a period applies below its upper bound.
DAY_PERIODS = (
    (6, "madrugada"),
    (12, "manha"),
    (18, "tarde"),
    (24, "noite"),
)

# Blocklist scopes that take effect: terms hide words and hashtags, domains
# hide link domains and their subdomains.
SCOPE_TERM = "termo"
SCOPE_DOMAIN = "dominio"

# Window, lateness and ranking parameters of the stored facts and reports.
WINDOW = "30 seconds"
WINDOW_SECONDS = 30
WATERMARK = "1 minute"
TRIGGER = "15 seconds"
WORDS_PER_WINDOW = 50
TOP_TERMS = 15
TOP_LANGUAGES = 10
MIN_WORD_LENGTH = 3
MIN_HASHTAG_LENGTH = 2
MIN_DOMAIN_LENGTH = 3
KEEP_DAYS = 1
