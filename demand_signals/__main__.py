from demand_signals.cli import main

if __name__ == "__main__":
    main()
